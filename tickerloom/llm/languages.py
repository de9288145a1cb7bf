"""Identifies languages in two stages: first the language family, then the language within that family.

Both stages use one-vs-one linear support vector machines (SVMs). Each second-stage SVM is trained on only two related
languages, so it learns the features that distinguish that pair. Each SVM is trained in its own task, and prediction
is a scan with no shuffle.
"""

from collections.abc import Iterator, Mapping
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm.arrays import (
    Batches,
    iter_group_batches,
    slice_batches_by_text_size,
)
from tickerloom.llm.frames import broadcast_if_small, broadcast_object
from tickerloom.llm.language_model import (
    FEATURE_BITS,
    OneVsOneClassifier,
    LanguageModel,
    featurize,
    train_linear_svm,
)
from tickerloom.operators.rows import with_group_aggregates
from tickerloom.operators.workers import (
    limit_batch_size,
    map_batches,
    iter_with_memory_release,
)
from tickerloom.sources.scratch import materialize, scratch_scope

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt uz",
    "indo-iranian": "bn fa gu hi mr ne pa ps ur",
    "semitic": "am ar he mt",
    "austronesian": "id jv ms su tl",
}
FAMILY_BY_LANGUAGE = {
    code: family
    for family, codes in LANGUAGE_FAMILIES.items()
    for code in codes.split()
}
# Each SVM has 64 KB of weights, so this caps a model at 128 MB.
MAX_CLASSIFIERS = 2048
_EXCERPT_WORDS = (2, 6, 20)


def fit_language_model(
    labelled_texts: DataFrame,
    texts_per_language: int = 1000,
    family_by_language: Mapping[str, str] = FAMILY_BY_LANGUAGE,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, sampling up to ``texts_per_language`` distinct texts per language by hash.

    Rows with a null language or no letters are dropped. If no rows remain, the model has no languages.
    """
    with scratch_scope():
        sample = _sample_per_language(labelled_texts, texts_per_language)
        languages_by_family = {}
        for (language,) in (
            sample.select("lang").distinct().orderBy("lang").take(MAX_CLASSIFIERS + 2)
        ):
            languages_by_family.setdefault(
                family_by_language.get(language, language), []
            ).append(language)
        class_sets = [
            list(languages_by_family.values()),
            *(
                [[language] for language in family]
                for family in languages_by_family.values()
            ),
        ]
        if (
            sum(len(classes) * (len(classes) - 1) // 2 for classes in class_sets)
            > MAX_CLASSIFIERS
        ):
            raise ValueError(
                f"These languages need over {MAX_CLASSIFIERS} machines; group them into families."
            )
        class_pairs = [
            pair for classes in class_sets for pair in combinations(classes, 2)
        ]
        svm_weights = iter(
            _train_pairwise_classifiers(sample, class_pairs, texts_per_language)
            if class_pairs
            else []
        )
        alphabet = _collect_alphabet(sample)

    def build_classifier(names: list[str]) -> OneVsOneClassifier:
        columns = [next(svm_weights) for _ in combinations(names, 2)]
        return OneVsOneClassifier(
            names, np.array(columns, np.float32).reshape(-1, 1 << FEATURE_BITS).T.copy()
        )

    family_classifier = build_classifier(list(languages_by_family))
    return LanguageModel(
        family_classifier,
        {
            family: build_classifier(names)
            for family, names in languages_by_family.items()
        },
        alphabet,
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for each row, based only on its full ``text``.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has no languages.
    Exact ties resolve to the first class. Each input row produces one output row, including duplicates and rows with a
    null id. Extra columns are ignored, and empty input returns an empty DataFrame.
    """
    return documents.select(
        "doc_id", _predict_language(documents, model).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose :func:`identify_languages` score is at least ``min_score``, preserving all columns.

    A model with no languages cannot score texts, so it only filters out texts that have no letters.
    """
    with_letters_df = documents.filter(_has_letter())
    return (
        with_letters_df.filter(
            _predict_language(documents, model)["score"] >= min_score
        )
        if model.languages
        else with_letters_df
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _predict_language(documents: DataFrame, model: LanguageModel) -> Column:
    load_model = broadcast_object(documents.sparkSession, model)

    def predict_batches(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        loaded_model = load_model()
        for texts in text_batches:
            slices = slice_batches_by_text_size(
                [pa.record_batch({"text": texts})], 1 << 18
            )
            predictions = [
                pair
                for batch in slices
                for pair in loaded_model.predict(batch["text"].to_pylist())
            ]
            yield pa.array(
                predictions,
                pa.struct({"lang_pred": pa.string(), "score": pa.float64()}),
            )

    @F.arrow_udf("lang_pred string, score double")
    def predict(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return iter_with_memory_release(predict_batches(text_batches))

    limit_batch_size(documents.sparkSession)
    return predict(F.col("text").cast("string"))


def _sample_per_language(
    labelled_texts: DataFrame, texts_per_language: int
) -> DataFrame:
    """Sample the texts with the lowest hashes in each language and add their ``rank``. Only the hashes are sorted."""
    texts_df = labelled_texts.filter(F.col("lang").isNotNull() & _has_letter()).select(
        "lang", "text"
    )
    texts_df = texts_df.withColumn("lot", F.xxhash64("lang", "text"))
    hashes_df = materialize(texts_df.select("lang", "lot").distinct())
    # Hashes are uniform, so prefiltering at twice the expected threshold bounds the rows each language's task sorts.
    counts_df = with_group_aggregates(
        hashes_df, ["lang"], "lot", texts=(F.count, F.col("lot"))
    )
    candidates_df = counts_df.filter(
        (F.col("lot") / 2.0**64 + 0.5) * F.col("texts") <= 2 * texts_per_language + 32
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("lot")).alias("rank")
    sampled_hashes_df = materialize(
        candidates_df.select("lot", rank).filter(F.col("rank") <= texts_per_language)
    )
    return materialize(
        texts_df.join(broadcast_if_small(sampled_hashes_df), "lot").dropDuplicates(
            ["lot"]
        )
    )


def _collect_alphabet(sample: DataFrame) -> frozenset[str]:
    def extract_letters(batches: Batches) -> Batches:
        for batch in slice_batches_by_text_size(batches):
            letters = filter(
                str.isalpha, set(" ".join(batch["text"].to_pylist()).lower())
            )
            yield pa.record_batch({"letter": pa.array(letters, pa.string())})

    return frozenset(
        row.letter
        for row in map_batches(sample, extract_letters, "letter string")
        .distinct()
        .collect()
    )


def _train_pairwise_classifiers(
    sample: DataFrame,
    class_pairs: list[tuple[list[str], list[str]]],
    texts_per_class: int,
) -> list[np.ndarray]:
    """Fit SVM weights for each pair of classes, splitting ``texts_per_class`` evenly across a class's languages."""
    assignments = [
        {
            "machine": classifier_id,
            "lang": language,
            "sign": label,
            "texts": -(-texts_per_class // len(languages)),
        }
        for classifier_id, pair in enumerate(class_pairs)
        for languages, label in zip(pair, (1, -1))
        for language in languages
    ]
    assigned_df = sample.join(
        F.broadcast(
            sample.sparkSession.createDataFrame(pa.Table.from_pylist(assignments))
        ),
        "lang",
    )
    examples_df = assigned_df.filter(F.col("rank") <= F.col("texts")).repartitionById(
        len(class_pairs), F.col("machine").cast("int")
    )
    sorted_df = examples_df.sortWithinPartitions("machine", "lang", "rank").select(
        "machine", "sign", "text"
    )
    weight_rows = map_batches(
        sorted_df, _train_partition, "machine long, weights binary"
    ).collect()
    return [np.frombuffer(weights, "<f4") for _, weights in sorted(weight_rows)]


def _train_partition(batches: Batches) -> Batches:
    for group in iter_group_batches(batches, "machine"):
        examples, labels = [], []
        for text, label in zip(group["text"], group["sign"].to_pylist()):
            vectors = [
                features
                for features in featurize(list(_with_excerpts(text.as_py())))
                if features
            ]
            examples += [
                features._replace(slots=features.slots.astype(np.uint16))
                for features in vectors
            ]
            labels += [label] * len(vectors)
        weights = train_linear_svm(examples, labels).astype("<f4").tobytes()
        yield pa.record_batch({"machine": group["machine"][:1], "weights": [weights]})


def _with_excerpts(text: str) -> Iterator[str]:
    """Yield the full text and a few short excerpts, augmenting the training data to cover short texts."""
    yield text
    words = text.split()
    for index, length in enumerate(_EXCERPT_WORDS, 1):
        start = len(words) * index // (len(_EXCERPT_WORDS) + 1)
        yield " ".join(words[start : start + length])
