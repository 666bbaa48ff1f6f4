"""Recurring lines: a log-template tree finds lines that differ only in variable fields.

The tree has a fixed depth: a line goes by its number of tokens, then by its leading tokens, to a
leaf. Tokens with digits are variable from the start. In a leaf, lines that share enough of their
tokens have one template, in which tokens that differ become variable. Lines whose template occurs
in enough documents are boilerplate and are dropped: two for long lines, which don't recur by
chance, more for short ones. Templates of mostly variable tokens, such as rows of numbers, are data
and stay. A line that recurs word for word is dropped whatever template it has joined.

Similar lines meet by parts of their tokens: if at most a quarter of them differ, and the tokens are
dealt into more parts than that, one part is the same. Each line is compared with the first line of
each of its parts only, so a leaf's cost grows with its lines, not with their pairs. A leaf that too
few documents reach is skipped: none of its templates can recur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtrace.llm.graph import components
from roadtrace.llm.selection import pick
from roadtrace.session import materialize

LEADING_TOKENS = 3
SIMILARITY = 0.75
RECURRING_DOCUMENTS = 6
LONG_LINE = 50  # tokens; longer lines recur from two documents on
FIXED = 0.5  # least share of a template's tokens that are the same in all its lines
VARIABLE = "<*>"


def least_documents(n_tokens: Column) -> Column:
    """In how many documents a line of so many tokens must occur to be recurring."""
    return F.when(n_tokens > LONG_LINE, 2).otherwise(RECURRING_DOCUMENTS)


def tokens_of(line: str) -> Column:
    """The tokens between a line's spaces."""
    return F.array_remove(F.split(line, " "), "")


def masked(tokens: Column) -> Column:
    """Tokens, those with digits variable."""
    return F.transform(tokens, lambda t: F.when(t.rlike("[0-9]"), VARIABLE).otherwise(t))


def similar_lines(lines: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between similar lines of a leaf, given as ``leaf``, ``line``, ``tokens``."""
    parts = F.floor(F.size("tokens") * (1 - SIMILARITY)) + 1
    dealt = lines.select("leaf", "line", parts.alias("parts"), F.posexplode("tokens")) \
        .groupBy("leaf", "line", (F.col("pos") % F.col("parts")).alias("part")) \
        .agg(F.bit_xor(F.xxhash64("pos", "col")).alias("content"))
    dealt = materialize(dealt, "parts-of-lines")
    part = ["leaf", "part", "content"]
    first = dealt.groupBy(part).agg(F.min("line").alias("first"), F.count("*").alias("n")) \
        .where("n > 1").drop("n")
    pairs = dealt.join(first, part).where("line <> first").select("line", "first").distinct()
    same = F.filter(F.zip_with("tokens", "others", lambda x, y: x == y), lambda equal: equal)
    return pairs.join(lines.select("line", "tokens"), "line") \
        .join(lines.select(F.col("line").alias("first"), F.col("tokens").alias("others")), "first") \
        .where(F.size(same) >= SIMILARITY * F.size("tokens")) \
        .select(F.col("line").alias("a"), F.col("first").alias("b"))


def templates_of(lines: DataFrame) -> DataFrame:
    """``line``, ``template``, ``merged`` and ``n_tokens`` for every line and each template it has.

    A line is a template of its own (not ``merged``), and shares one with the lines it is linked
    with. Templates of mostly variable tokens are left out.
    """
    n_tokens = F.size("tokens").alias("n_tokens")
    own = lines.where(F.size(F.array_remove("tokens", VARIABLE)) >= FIXED * F.size("tokens")) \
        .select("line", F.col("line").alias("template"), F.lit(False).alias("merged"), n_tokens)
    groups = components(similar_lines(lines)).toDF("line", "template")
    shared = materialize(lines.join(groups, "line"), "lines-of-templates")
    fixed = (F.min("col") == F.max("col")) & (F.min("col") != VARIABLE)
    kept = shared.select("template", F.posexplode("tokens")).groupBy("template", "pos") \
        .agg(fixed.cast("int").alias("fixed")).groupBy("template") \
        .agg(F.avg("fixed").alias("fixed")).where(F.col("fixed") >= FIXED)
    return own.union(shared.join(kept, "template", "left_semi").select(
        "line", "template", F.lit(True), n_tokens))


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Every document without its lines of recurring templates.

    Returns ``id_col``, ``text``, ``n_lines`` and ``n_dropped``. Lines end at line feeds, tokens
    at spaces; blank lines stay. A null text counts as empty, with one blank line. Equal texts count
    as documents of their own. Lines of any length are compared whole. One row per input row,
    repeated rows and null ids too; an empty table gives an empty one. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                       F.split(text, "\n").alias("lines"))
    tokens = tokens_of("line")
    # Tokens are masked only where they are needed: the leading ones, and lines that may recur.
    lines = rows.select("row", F.posexplode("lines").alias("nr", "line")) \
        .where(F.trim("line") != "").select("row", "nr", "line", F.size(tokens).alias("n_tokens"),
                                            F.slice(tokens, 1, LEADING_TOKENS).alias("leading")) \
        .withColumn("leaf", F.xxhash64("n_tokens", masked(F.col("leading"))))
    reached = lines.select("leaf", "n_tokens", "row").distinct() \
        .groupBy("leaf", "n_tokens").agg(F.count("*").alias("n")) \
        .where(F.col("n") >= least_documents(F.col("n_tokens"))).select("leaf")
    likely = pick(lines.select("row", "nr", "leaf", "line"), reached, "left_semi").select(
        "row", "nr", "leaf", F.array_join(masked(tokens), " ").alias("text"))
    likely = materialize(likely.withColumn("line", F.xxhash64("text")), "likely-lines")
    different = materialize(likely.select("leaf", "line", "text").distinct().select(
        "leaf", "line", F.split("text", " ").alias("tokens")), "different-lines")
    found = likely.select("row", "nr", "line").join(templates_of(different), "line")
    found = materialize(found.drop("line"), "lines-with-templates")
    template = ["template", "merged", "n_tokens"]
    recurring = found.select("row", *template).distinct().groupBy(template) \
        .agg(F.count("*").alias("n")).where(F.col("n") >= least_documents(F.col("n_tokens")))
    dropped = found.join(recurring, template, "left_semi") \
        .groupBy("row").agg(F.collect_set("nr").alias("dropped"))
    gone = F.coalesce("dropped", F.array().cast("array<int>"))
    return rows.join(dropped, "row", "left").select(
        F.col("id").alias(id_col),
        F.array_join(F.filter("lines", lambda line, i: ~F.array_contains(gone, i)), "\n")
        .alias("text"), F.size("lines").alias("n_lines"), F.size(gone).alias("n_dropped"))
