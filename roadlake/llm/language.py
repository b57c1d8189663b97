"""The language of whole texts, decided by language family first."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.llm.linear_svm import OneVersusOne

UNDETERMINED = "und"
#: Labelled documents of each language, on average, that the machines are fitted on.
SAMPLE_PER_LANGUAGE = 400
#: One document in so many is held out of learning.
FOLDS = 5
#: Closely related languages by ISO 639-1 code. A language of no family here is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "an ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt uz",
    "indic": "as bn gu hi mr ne or pa sa sd si ur",
    "iranian": "fa ku ps tg",
    "dravidian": "kn ml ta te",
    "semitic": "am ar he mt",
    "malayic": "id jv ms su",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

FEATURES = 4096
#: ASCII characters that are no letters separate words.
_TO_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
#: Bytes whose trigrams are counted at once, which bounds the memory of very long texts.
_BLOCK = 1 << 20


def trigram_profile(text: str | None) -> np.ndarray | None:
    """Square roots of the shares of a text's hashed byte trigrams; None without a letter."""
    if not text or not any(map(str.isalpha, text)):
        return None
    letters = b" " + b" ".join(text.lower().encode("utf-8", "surrogatepass").translate(_TO_LETTERS).split()) + b" "
    counts = np.zeros(FEATURES)
    for start in range(0, len(letters) - 2, _BLOCK):
        octets = np.frombuffer(letters[start : start + _BLOCK + 2], np.uint8).astype(np.int32)
        trigrams = (octets[:-2] * 8191 + octets[1:-1] * 127 + octets[2:]) % FEATURES
        counts += np.bincount(trigrams, minlength=FEATURES)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


class LanguageModel:
    """Picks a family, then a language within it."""

    def __init__(self, profiles: np.ndarray, languages: np.ndarray):
        families = np.array([FAMILY_OF.get(code, code) for code in languages])
        self._families = OneVersusOne(profiles, families)
        self._languages = {
            family: OneVersusOne(profiles[families == family], languages[families == family])
            for family in self._families.labels
        }

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1 that grows with the smaller margin of the two decisions."""
        profile = trigram_profile(text)
        if profile is None:
            return UNDETERMINED, 0.0
        family, margin = self._families.choose(profile)
        language, inner = self._languages[family].choose(profile)
        return language, float(1 / (1 + np.exp(-4 * min(margin, inner))))


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id as text, modulo ``folds``, is ``fold``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def fit_language_model(docs: DataFrame, sample: int = SAMPLE_PER_LANGUAGE, folds: int = FOLDS) -> LanguageModel | None:
    """Fit on about ``sample`` labelled documents of each language, picked by a hash of their id.

    Documents whose fold is 0 are left out. None if no document can be learned from.
    """
    known = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & ~in_fold(F.col("doc_id"), folds, 0))
    sizes = known.groupBy("lang").count().withColumn("share", F.lit(sample) / F.col("count"))
    picked = known.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000)) < F.col("share") * 1_000_000
    )

    def profiled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            profiles = [p if (p := trigram_profile(t.as_py())) is None else p.tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(profiles, pa.binary())], ["lang", "profile"])

    rows = picked.select("lang", "text").mapInArrow(profiled, "lang string, profile binary").dropna().collect()
    if not rows:
        return None
    rows.sort()
    profiles = np.array([np.frombuffer(row.profile, np.float32) for row in rows])
    return LanguageModel(profiles, np.array([row.lang for row in rows]))


def _with_language(docs: DataFrame, sample: int, folds: int) -> DataFrame:
    """``docs`` with the column ``_found``: language and score of each text."""
    model = fit_language_model(docs, sample, folds)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        found = [(UNDETERMINED, 0.0) if model is None else model.predict(t.as_py()) for t in texts]
        languages, scores = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"]
        )

    return docs.withColumn("_found", predicted(F.col("text").cast("string")))


def identify_languages(docs: DataFrame, sample: int = SAMPLE_PER_LANGUAGE, folds: int = FOLDS) -> DataFrame:
    """``docs`` with the columns lang_pred and score, predicted from the whole text alone.

    The model learns from the texts and non-null ``lang`` values of ``docs``
    itself, without the documents of fold 0. ``lang_pred`` is a learned language;
    texts that are null or hold no letter, or all texts if nothing could be
    learned, are ``und`` with score 0. Columns of these two names are replaced.
    """
    found = _with_language(docs, sample, folds)
    return found.withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")}).drop("_found")


def keep_identified(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The documents whose language was recognized, with ``lang`` set to it.

    Documents without letters, and those whose score is below ``min_score``, go.
    """
    found = _with_language(docs, SAMPLE_PER_LANGUAGE, FOLDS)
    kept = found.where((F.col("_found.lang") != UNDETERMINED) & (F.col("_found.score") >= min_score))
    return kept.withColumn("lang", F.col("_found.lang")).select(docs.columns)
