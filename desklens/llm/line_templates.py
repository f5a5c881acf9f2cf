"""Remove boilerplate lines, even where a name, date or number varies from page to page.

Lines are parsed as in the fixed-depth tree of Drain (He et al., 2017). Tokens containing a digit
become wildcards, and a line's token count and leading tokens determine its leaf. Within a leaf, a
line's tokens that are most frequent at their position form its template, and the rest are variable
fields. Using counts instead of Drain's incremental updates makes results independent of row order.
"""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from desklens.llm.scale import attach, join_to_texts, row_key, text_digest
from desklens.sources.workspace import materialize

WILDCARD = "<*>"

_TOKEN_WITH_DIGIT = r"(?<![^ ])[^ \d]*+\d[^ ]*+"


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for detecting templates that recur in at least ``min_documents`` documents.

    Lines that share a template have the same token count and ``leading_tokens``, and match in at
    least a ``similarity`` fraction of their positions. With ``keep_first``, a template's lines are
    kept in the document with the smallest id, so that a widely copied article is not lost entirely.
    """

    min_documents: int = 5
    leading_tokens: int = 3
    similarity: float = 0.7
    keep_first: bool = True


def drop_recurring_lines(
    docs: DataFrame,
    settings: TemplateSettings = TemplateSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    count_col: str | None = None,
) -> DataFrame:
    """Remove lines that match a recurring template, keeping every row.

    If set, ``count_col`` holds the number of lines removed. Lines are split on line feeds and
    tokens on ASCII whitespace. Blank lines and all retained lines are unchanged, and a null text
    stays null. Rows with the same id and text count as one document and get the same result. Other
    columns pass through regardless of name. Empty input returns no rows. Each text is split in
    memory, using a few times its size.
    """
    lines = find_recurring_lines(docs, settings, id_col, text_col)
    if settings.keep_first:
        lines = lines.where(~F.col("document.id").eqNullSafe(F.col("first_id")))
    lines_to_drop = lines.groupBy("document").agg(
        F.collect_set("line_number").alias("dropped")
    )
    rows = docs.select(
        F.struct("*").alias("row"), row_key(id_col, text_col).alias("document")
    )

    text = F.col("row")[text_col]
    dropped = F.col("dropped")
    cleaned = F.when(dropped.isNull(), text).otherwise(_remove_lines(text, dropped))
    row = F.col("row").withField(text_col, cleaned)
    if count_col:
        row = row.withField(count_col, F.zeroifnull(F.array_size(dropped)).cast("long"))
    joined = rows.join(materialize(lines_to_drop), "document", "left")
    return joined.select(row.alias("row")).select("row.*")


def drop_boilerplate(
    docs: DataFrame,
    settings: TemplateSettings = TemplateSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 50,
) -> DataFrame:
    """Apply :func:`drop_recurring_lines` and drop rows it shortens to under ``min_words`` words.

    What remains of such a row is often the one edited line of a copy, which is too different from
    the original to be detected as a duplicate. Unchanged rows are kept if they contain any word.
    """
    count_col = f"lost_lines_{uuid4().hex}"
    cleaned = drop_recurring_lines(docs, settings, id_col, text_col, count_col)
    text = F.col(text_col)
    is_long_enough = text.rlike(rf"\A(?:\s*+\S++){{{min_words}}}+")
    should_keep = F.when(F.col(count_col) > 0, is_long_enough).otherwise(
        text.rlike(r"\S")
    )
    return cleaned.where(should_keep).drop(count_col)


def find_recurring_lines(
    docs: DataFrame,
    settings: TemplateSettings = TemplateSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the ``document`` key and 0-based ``line_number`` of lines with a recurring template.

    ``template`` identifies the template, ``documents`` is its document frequency and ``first_id``
    is the smallest id it appears in. Leaves with too few lines for a recurring template are pruned,
    so most prose is never shuffled. Identical lines are aggregated before their tokens are counted.
    """
    lines = _parse_lines(docs, settings.leading_tokens, id_col, text_col)
    leaves = (
        lines.groupBy("leaf").count().where(F.col("count") >= settings.min_documents)
    )
    candidates = join_to_texts(lines, leaves, "leaf", "count", "document").where(
        F.isnotnull("count")
    )
    candidates = materialize(
        candidates.drop("count").withColumn("shape", text_digest(F.col("line")))
    )

    line_templates = materialize(_extract_templates(candidates, settings.similarity))
    occurrences = candidates.select("document", "line_number", "shape")
    parsed = attach(occurrences, line_templates, "shape", "lines", "document")
    parsed = materialize(parsed.select("document", "line_number", "template"))
    templates = parsed.groupBy("template").agg(
        F.count_distinct("document").alias("documents"),
        F.min("document.id").alias("first_id"),
    )
    recurring = materialize(
        templates.where(F.col("documents") >= settings.min_documents)
    )
    return attach(parsed, recurring, "template", "documents", "document").where(
        "documents > 0"
    )


def _parse_lines(
    docs: DataFrame, leading_tokens: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each non-blank line, masked and whitespace-normalized, with its parse tree leaf."""
    raw = docs.select(
        row_key(id_col, text_col).alias("document"), F.col(text_col).alias("text")
    )
    raw = raw.select(
        "document", F.posexplode(F.split("text", "\n")).alias("line_number", "raw")
    )
    # Wrap in explode() so that the downstream filter and joins do not re-evaluate the masking.
    masked = F.explode(F.array(_mask_numeric_tokens(F.trim("raw")))).alias("line")
    lines = raw.select("document", "line_number", masked).where("line != ''")
    leaf = F.xxhash64(
        _token_count(F.col("line")), F.substring_index("line", " ", leading_tokens)
    )
    return lines.withColumn("leaf", leaf)


def _token_count(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1


def _mask_numeric_tokens(line: Column) -> Column:
    """Normalize whitespace and replace tokens containing a digit with a wildcard.

    A line with over two thirds such tokens is treated as data (e.g. a table row) and not masked.
    """
    normalized = F.trim(F.regexp_replace(line, r"\s+", " "))
    is_data = 3 * F.regexp_count(
        normalized, F.lit(_TOKEN_WITH_DIGIT)
    ) > 2 * _token_count(normalized)
    is_plain = ~(line.rlike(r"[0-9\t-\r]") | line.contains("  "))
    masked = F.regexp_replace(normalized, _TOKEN_WITH_DIGIT, WILDCARD)
    return F.when(is_plain, line).when(is_data, normalized).otherwise(masked)


def _extract_templates(lines: DataFrame, similarity: float) -> DataFrame:
    """Derive each distinct line's template from its highest-support tokens, including ties."""
    line_counts = lines.groupBy("leaf", "shape", "line").agg(
        F.count("*").alias("lines")
    )
    tokens = line_counts.select(
        "*", F.posexplode(F.split("line", " ")).alias("place", "token")
    )
    token_key = F.xxhash64("leaf", "place", "token").alias("cell")
    keyed_tokens = materialize(tokens.select("shape", "lines", token_key))
    token_counts = keyed_tokens.groupBy("cell").agg(
        F.sum("lines").alias("support"), F.count("*").alias("uses")
    )
    with_support = attach(
        keyed_tokens,
        materialize(token_counts.where("uses > 1")),
        "cell",
        "uses",
        "shape",
    )

    entry = F.struct(F.coalesce("support", "lines").alias("support"), "cell")
    ranked = with_support.groupBy("shape", "lines").agg(
        F.sort_array(F.collect_list(entry), asc=False).alias("cells")
    )
    min_tokens = F.greatest(
        F.ceil(F.round(F.size("cells") * similarity, 6)), F.lit(1)
    ).cast("int")
    min_support = F.element_at("cells", min_tokens).support
    fixed_tokens = F.filter("cells", lambda token: token.support >= min_support).cell
    template = text_digest(fixed_tokens.cast("string"))
    return ranked.select("shape", "lines", template.alias("template"))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(keep_indices, lambda i: lines[i]), "\n")

    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
