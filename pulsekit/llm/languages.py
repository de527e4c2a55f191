"""Language of whole texts by compression: the language whose dictionary encodes a text shortest."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsekit.plans.outputs import stage
from pulsekit.session import ship_package
from pulsekit.sources.tables import read_table

#: A language's dictionary holds so many slices of different texts, each of so many characters.
SLICES, SLICE_CHARS = 200, 400
#: Languages with most documents that get a dictionary.
MOST_LANGUAGES = 400
#: Texts are encoded in pieces of so many bytes, so that the dictionary stays as useful as at the start.
PIECE_BYTES = 4096
LEVEL = 7
UNKNOWN = "und"


def letters_only(text: Column) -> Column:
    """Lower-case letters and their marks, everything between words as one space."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " ")


def dictionaries(spark: SparkSession, docs: DataFrame, learn: Column) -> dict[str, bytes]:
    """Raw dictionary of each language, commonest language first.

    Made from the middle of at most ``SLICES`` different texts per language, chosen by a hash,
    so their size doesn't grow with the input.
    """
    known = docs.where(learn & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    chosen = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES)
    middle = F.greatest(F.lit(1), ((F.length("text") - SLICE_CHARS) / 2).cast("int"))
    slices = known.select("lang", F.trim(letters_only(F.substring("text", middle, F.lit(SLICE_CHARS)))).alias("slice"))
    slices = stage(spark, slices.where("slice <> ''").distinct(), "languages", "texts").withColumn("order", F.xxhash64("slice"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("order", "slice"))
    slices = stage(spark, slices.withColumn("place", first).where(F.col("place") <= SLICES), "languages", "slices")
    joined = slices.groupBy("lang").agg(F.array_join(F.array_sort(F.collect_list("slice")), " ").alias("content"))
    content = {row.lang: row.content.encode() for row in joined.join(F.broadcast(chosen), "lang").select("lang", "content").collect()}
    return {row.lang: content[row.lang] for row in chosen.collect() if row.lang in content}


class Encoders:
    """One compressor per language, each primed with the language's dictionary."""

    def __init__(self, contents: dict[str, bytes]):
        self.encoders = []
        for content in contents.values():
            settings = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, source_size=PIECE_BYTES, dict_size=len(content), write_content_size=0, write_checksum=0, write_dict_id=0)
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self.encoders.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings))

    def sizes(self, text: bytes) -> list[int]:
        """Encoded size of the whole text in each language."""
        pieces = [text[k : k + PIECE_BYTES] for k in range(0, len(text), PIECE_BYTES)]
        return [sum(len(encoder.compress(piece)) for piece in pieces) for encoder in self.encoders]


def identify(spark: SparkSession, docs: DataFrame, learn: Column, certain: float = 0.9) -> DataFrame:
    """Language of every whole text: doc_id, lang_pred, score, certain.

    Dictionaries come from rows with a ``lang`` where ``learn`` holds.  ``score`` weighs the
    shortest encoding against all others, each byte more halving a language's weight; where it
    is below ``certain`` the margin is too narrow to rely on, and ``certain`` is false.  Equal
    sizes go to the commoner language.  Null texts, texts without letters and, where nothing
    could be learnt, all texts are ``und`` with score 0.  Repeated rows are judged each on its
    own; other columns are ignored.
    """
    ship_package()
    contents = dictionaries(spark, docs, learn)
    names = list(contents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = Encoders(contents)
        for batch in batches:
            found, scores = [], []
            for text in batch["letters"]:
                sizes = encoders.sizes(text.as_py().encode()) if text.is_valid else []
                best = min(sizes, default=0)
                found.append(names[sizes.index(best)] if sizes else UNKNOWN)
                scores.append(1 / sum(2.0 ** max(best - size, -1000) for size in sizes) if sizes else 0.0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    letters = F.when(F.col("text").rlike(r"\p{L}"), letters_only(F.concat(F.lit(" "), "text", F.lit(" "))))
    judged = docs.select("doc_id", letters.alias("letters")).mapInArrow(run, "doc_id long, lang_pred string, score double")
    return judged.withColumn("certain", F.col("score") >= certain)


def text_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; one in four is held out of the dictionaries."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = identify(spark, read_table(spark, base_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "certain")
