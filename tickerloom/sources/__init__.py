"""Schema definitions, landing zone readers, and the tables and topics that the jobs write."""
