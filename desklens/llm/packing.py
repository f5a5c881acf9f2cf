"""Pack documents, in order, into training sequences that end at sentence boundaries.

Dynamic programming chooses the split points that minimise padding plus a penalty for each split
inside a document. The corpus is first range-partitioned by id into blocks of equal byte size.
Blocks are packed in parallel and the result is optimal within each, at the cost of one partially
filled sequence per block. Block boundaries depend only on the data, so the result is independent
of the storage layout.
"""

import re
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from desklens.functions.frames import array_literal
from desklens.llm.kernels.tokens import Vocabulary
from desklens.llm.kernels.windows import Packer, PackingSettings
from desklens.llm.scale import lower_bound, row_key, text_or_empty, with_offsets
from desklens.sources.workspace import materialize

# The query plan holds one boundary key per task. With more blocks than this, each task packs
# several blocks sequentially, which does not affect the result.
_MOST_TASKS = 50_000

_PIECE_COLUMNS = "start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
_LINE_OR_WIDE_STOP = "(\n|。|！|？)$".encode()
_STOP = rb"""[.!?]["')\]]*$"""


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    settings: PackingSettings = PackingSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document chunk: its id, ``start``, ``length`` and packed ``token_ids``.

    A document is encoded as its token ids followed by ``end_id``, ``doc_tokens`` in total, and each
    token belongs to exactly one chunk. The chunk starts at ``offset`` in sequence ``sequence_id``.
    Sequence ids increase with document ids, with gaps between blocks.

    Null text is treated as empty, null ids sort first, and duplicate rows are each packed. Other
    columns are ignored, and empty input yields no rows. A task holds one block's token ids in
    memory, so a very long text increases memory use. Texts are shuffled once; tokens never are.
    """
    key = row_key(id_col, text_col)
    text = text_or_empty(text_col)
    keyed = docs.select(key.alias("key"), text.alias("text"))
    block_bytes, start_offsets, task_id = _plan_range_partitions(
        keyed, settings.block_bytes
    )
    partitioned = keyed.withColumn("task", task_id).repartitionById(
        len(start_offsets), "task"
    )
    first_byte = array_literal(start_offsets, "array<long>")[F.col("task")].alias(
        "first_byte"
    )
    ordered = partitioned.sortWithinPartitions("key.id", "key.hash").select(
        first_byte, "key.*", "text"
    )
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, {_PIECE_COLUMNS}"
    pack = partial(build_packer(vocabulary, settings), block_bytes)
    return ordered.mapInArrow(pack, schema).withColumnRenamed("id", id_col)


def assemble_sequences(
    chunks: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``token_ids`` padded to ``window``, and ``piece_lengths``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    ).alias("parts")
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks, F.sum("length").alias("n_tokens")
    )
    pad_hex = F.lit(pad_id.to_bytes(4, "little").hex())
    padding = F.unhex(F.repeat(pad_hex, (window - F.col("n_tokens")).cast("int")))
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        F.concat(token_ids, padding).alias("token_ids"),
        F.col("parts.length").alias("piece_lengths"),
    )


def build_packer(vocabulary: Vocabulary, settings: PackingSettings) -> Packer:
    """Build a packer with token masks for detecting sentence boundaries.

    A sentence ends at a newline, CJK terminal punctuation, or ASCII terminal punctuation followed
    by a space.
    """
    tokens = vocabulary.tokens.to_pylist() + [b""] * (
        settings.end_id + 1 - len(vocabulary.tokens)
    )

    def match_tokens(pattern: bytes) -> np.ndarray:
        return np.array(
            [match is not None for match in map(re.compile(pattern).search, tokens)]
        )

    is_hard_boundary = match_tokens(_LINE_OR_WIDE_STOP)
    return Packer(
        vocabulary,
        is_hard_boundary | match_tokens(_STOP),
        is_hard_boundary,
        match_tokens(b"^ "),
        settings,
    )


def _plan_range_partitions(
    keyed: DataFrame, max_block_bytes: int
) -> tuple[int, list[int], Column]:
    """Return the block size, each task's starting byte offset, and a task id expression."""
    sizes = materialize(
        keyed.groupBy("key").agg(F.sum(F.octet_length("text") + 1).alias("size"))
    )
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 1
    num_blocks = -(-total_bytes // max_block_bytes)
    block_bytes = -(-total_bytes // num_blocks)
    task_bytes = block_bytes * -(-num_blocks // _MOST_TASKS)
    offsets = with_offsets(sizes, ["key"], {"start": F.col("size")})
    boundary_df = offsets.where(
        f"start % {task_bytes} + size >= {task_bytes} AND start + size < {total_bytes}"
    )
    boundaries = sorted(boundary_df.selectExpr("start + size AS end", "key").collect())
    key_type = f"array<{keyed.schema['key'].dataType.simpleString()}>"
    boundary_keys = array_literal([row.key.asDict() for row in boundaries], key_type)
    start_offsets = [0, *(row.end for row in boundaries)]
    return (
        block_bytes,
        start_offsets,
        lower_bound(boundary_keys, len(boundaries), F.col("key")),
    )
