"""Forecasting, clustering and text scoring models built on the price table and the article store."""
