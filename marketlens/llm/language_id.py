"""Language identification by compression.

A text compresses best with a dictionary of its own language. Each language gets a raw
dictionary of passages from anywhere in its texts; a text is compressed with every one, and
the smallest result names the language. When the runner-up is nearly as small, the text is left undetermined.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.labelled import among_first
from marketlens.llm.store import bound_batches

UNDETERMINED = "und"
#: Whole texts are cut into passages of so many characters, and at most so many different
#: passages of a language are picked by a hash to fill its dictionary.
PASSAGE_CHARACTERS, SAMPLE_PASSAGES = 200, 1_000
DICTIONARY_BYTES = 1 << 16
LEVEL = 6
#: The least difference between the two smallest results, as a share of the second.
MARGIN = 0.01
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def identify_languages(docs: DataFrame, labelled: DataFrame, text_column: str = "text", language_column: str = "lang", margin: float = MARGIN) -> DataFrame:
    """Add the language of each whole text to ``docs``.

    ``labelled`` has texts with their languages to learn from; rows with a null in either
    are ignored. Adds ``closest`` (the language of the best dictionary), ``language`` (the
    same, or ``und`` where the margin is too narrow) and ``confidence`` from 0 to 1; columns
    of these names are replaced. Texts that are null or have no letter are ``und`` with
    confidence 0, as is every text when there is nothing to learn from. On a tie the
    language that comes first by name wins.
    """
    bound_batches(docs.sparkSession)
    docs = docs.drop("closest", "language", "confidence")
    samples = language_samples(labelled, text_column, language_column)
    shared = docs.sparkSession.sparkContext.broadcast(samples)
    added = [T.StructField("closest", T.StringType()), T.StructField("language", T.StringType()), T.StructField("confidence", T.DoubleType())]

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packers = {language: _packer(data) for language, data in shared.value.items()}
        for batch in batches:
            found = [_closest(packers, text.as_py(), margin) for text in batch.column(text_column)]
            columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.string(), pa.float64()))] if found else [pa.array([], t) for t in (pa.string(), pa.string(), pa.float64())]
            yield pa.record_batch([*batch.columns, *columns], [*batch.schema.names, *(field.name for field in added)])

    return docs.mapInArrow(identify, T.StructType([*docs.schema, *added]))


def language_samples(labelled: DataFrame, text_column: str, language_column: str) -> dict[str, bytes]:
    """A dictionary for each language, of different passages picked by a hash.

    Every passage of every text has the same chance, wherever in the text it stands.
    """
    labelled = labelled.select(F.col(language_column).alias("language"), F.col(text_column).alias("text")).dropna()
    passages = labelled.mapInArrow(_passages, "language string, text string").withColumn("order", F.xxhash64("text", F.lit("sample")))
    # One row per language, as many as there are dictionaries. Copies share their hashes, so only different passages count.
    numbers = passages.groupBy("language").agg(F.approx_count_distinct("order").alias("number"))
    rows = (
        passages.join(F.broadcast(numbers), "language")
        .where(among_first(F.col("order"), SAMPLE_PASSAGES, F.col("number")))
        .dropDuplicates(["language", "order"])
        .withColumn("place", F.row_number().over(Window.partitionBy("language").orderBy("order")))
        .where(F.col("place") <= SAMPLE_PASSAGES)
        .orderBy("language", "order")
        .select("language", "text")
        .collect()
    )
    samples: dict[str, list[str]] = {}
    for language, text in rows:
        samples.setdefault(language, []).append(text)
    return {language: " ".join(texts).encode()[-DICTIONARY_BYTES:] for language, texts in samples.items()}


def _passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The letters of each text in passages, beside the text's language."""
    for batch in batches:
        languages, passages = [], []
        for language, text in zip(*(column.to_pylist() for column in batch.columns)):
            letters = _letters(text)
            passages += (letters[i : i + PASSAGE_CHARACTERS] for i in range(0, len(letters), PASSAGE_CHARACTERS))
            languages += [language] * (len(passages) - len(languages))
        yield pa.record_batch([pa.array(languages, pa.string()), pa.array(passages, pa.string())], ["language", "text"])


def _letters(text: str) -> str:
    """Words in small letters; digits and signs say little about a language."""
    return _NOT_LETTERS.sub(" ", text.lower()).strip()


def _packer(sample: bytes) -> zstandard.ZstdCompressor:
    kept = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters.from_level(LEVEL, write_checksum=False, write_content_size=False, write_dict_id=False)
    return zstandard.ZstdCompressor(dict_data=kept, compression_params=settings)


def _closest(packers: dict[str, zstandard.ZstdCompressor], text: str | None, margin: float) -> tuple[str, str, float]:
    letters = _letters(text or "").encode()
    # What is left may still be numbers such as "½", which no language claims.
    if not packers or not any(map(str.isalpha, letters.decode())):
        return UNDETERMINED, UNDETERMINED, 0.0
    sizes = sorted((len(packer.compress(letters)), language) for language, packer in packers.items())
    best, language = sizes[0]
    # A byte more makes a language half as likely.
    confidence = float(1 / np.exp2(best - np.array([size for size, _ in sizes], float)).sum())
    clear = len(sizes) == 1 or sizes[1][0] - best >= margin * sizes[1][0]
    return language, language if clear else UNDETERMINED, confidence
