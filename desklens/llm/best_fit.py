"""Bin-pack whole documents into as few training sequences as possible.

Only documents longer than a sequence are split, so a model never loses context that would have
fit. Chunks are assigned by the sum-of-squares heuristic (Csirik et al., "On the Sum-of-Squares
Algorithm for Bin Packing", 2006): each placement minimizes the sum of squared counts of open
sequences, grouped by remaining capacity. This keeps sequences of every remaining capacity
available, so most end up exactly full.
"""

from functools import partial
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from desklens.llm.kernels.gaps import place_batches
from desklens.llm.kernels.word_tokens import (
    ChunkSettings,
    cut_batches,
    parse_end_of_word_merges,
)
from desklens.llm.scale import with_fields
from desklens.operators.scale.balance import find_hot_keys
from desklens.sources.workspace import materialize

DEFAULT_WORD_TOKENIZER = "word_bpe_49k.json"


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    settings: ChunkSettings = ChunkSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and split them into chunks, without a shuffle.

    Returns one row per chunk: the id, zero-based ``piece``, ``start``, ``length`` and packed
    ``token_ids``. Every chunk of a document except the last fills the context window.
    ``tokenizer_path`` points to a ``tokenizers`` library file.

    Null text is treated as empty and produces only the end token. Null ids and duplicate rows are
    processed normally, other columns are ignored, and empty input returns no rows. Each text is
    encoded whole, using about 15 times its size in memory.
    """
    texts_df = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    chunk_fn = partial(
        cut_batches, tokenizer_json, parse_end_of_word_merges(tokenizer_json), settings
    )
    id_type = texts_df.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, piece int, start long, length long, token_ids binary"
    return texts_df.mapInArrow(chunk_fn, schema).withColumnRenamed("id", id_col)


def bin_pack_chunks(
    chunks_df: DataFrame, settings: ChunkSettings = ChunkSettings()
) -> DataFrame:
    """Bin-pack rows by ``length``, adding a contiguous, zero-based ``sequence_id`` and ``offset``.

    Rows are hash-partitioned by value into groups of about ``group_pieces``. Groups are packed in
    parallel, longest chunk first. Each task streams its group and keeps only the open sequences in
    memory. The row hash also breaks ties, so the result is independent of the input's physical
    layout, unless a row is duplicated so often that its hash has to be salted.

    Duplicate rows are placed separately, and empty input returns no rows. Raises ValueError if a
    length is null or outside 1 to ``settings.window``. Other columns are carried through the single
    shuffle, but existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    hashed_df = chunks_df.select(
        F.struct("*").alias("row"),
        F.zeroifnull("length").alias("length"),
        F.xxhash64("*").alias("draw"),
        F.monotonically_increasing_id().alias("serial"),
    )
    staged_df = materialize(hashed_df)
    count, min_length, max_length = staged_df.agg(
        F.count("*"), F.min("length"), F.max("length")
    ).first()
    if count and not 1 <= min_length <= max_length <= settings.window:
        raise ValueError(f"every length must be from 1 to {settings.window}")

    num_groups = max(1, -(-count // settings.group_pieces))
    grouped_df = staged_df.withColumn(
        "group", F.pmod(_salt_hot_hashes(staged_df), F.lit(num_groups)).cast("int")
    )
    sorted_df = grouped_df.repartitionById(num_groups, "group").sortWithinPartitions(
        F.desc("length"), "draw"
    )
    schema = (
        StructType([staged_df.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    pack_fn = partial(place_batches, settings.window, min_length or 1)
    packed_df = sorted_df.select("row", "group", "length").mapInArrow(pack_fn, schema)
    return with_fields(packed_df, "row", "sequence_id", "offset")


def _salt_hot_hashes(df: DataFrame) -> Column:
    _, hot_keys_df = find_hot_keys(df, ["draw"])
    is_hot = F.col("draw").isin(
        [row.draw for row in hot_keys_df.collect()] if hot_keys_df else []
    )
    return F.when(is_hot, F.xxhash64("serial")).otherwise(F.col("draw"))
