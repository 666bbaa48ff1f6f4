"""Personal data in texts: patterns, and the terms around them that give them away.

Four kinds of identifiers are found by pattern: e-mail and IP addresses, card and phone numbers.
Each distinct identifier is a protected entity, and so are the domain and the names in an e-mail
address, which recur where whole addresses don't. A word discloses it if seeing the word tells nearly
as much as seeing the entity. Over all documents, the pointwise mutual information of word and
entity is compared with the entity's own information: the ratio is near 1 for a word that occurs
exactly in the entity's documents. One of the documents they share is left out of the count, so a
single document proves nothing, and near copies count as one document. Words from ``DISCLOSURE``
on are spans of kind ``term`` wherever they stand in the entity's documents.

All of it is DataFrame code; patterns never back-track over long runs of letters or digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtrace.llm.graph import components
from roadtrace.session import materialize

# Where a match may begin: not inside a run of its first characters, unless a match has just ended.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
# A word between spaces or punctuation, not a part of an address or a path.
TERM = (r"(?<![^\s\"'(\[“‘«，。、：；！？（「『《])\p{L}[\p{L}\p{M}]*+(?:['’-]\p{L}[\p{L}\p{M}]*+)*+"
        r"(?=[”’»，。、：；！？）」』》]|[\"')\],.;:!?]*+(?:\s|$))")
NAME = "[a-z]{3,}"  # in the part of an e-mail address before the domain
DISCLOSURE = 0.8
SHINGLE_WORDS = 5
COPY_SIMILARITY = 0.75  # of shingles, from which on texts are near copies
BANDS, HASHES_A_BAND = 16, 4  # near copies share a band but for one pair in 400
BROADCAST_TERMS = 200_000  # candidate terms; beyond, they are shuffled


def valid(kind: str, match: Column) -> Column:
    """Whether a pattern's match is an identifier of its kind."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: (
            F.length(F.regexp_replace(part, "^0+", "")) <= 3)
            & (F.right(F.concat(F.lit("00"), part), F.lit(3)) <= "255"))
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def matches(kind: str) -> Column:
    """A kind's matches in order: with the length of text since the last one.

    Takes the columns ``text`` and ``{kind}_gaps``, the texts between matches.
    """
    gaps = F.col(f"{kind}_gaps")

    def one(match: Column, i: Column) -> Column:
        return F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), i.alias("nr"), match.alias("match"),
            valid(kind, match).alias("valid"), F.length(F.get(gaps, i)).alias("gap"))

    return F.transform(F.regexp_extract_all("text", F.lit(PATTERNS[kind]), F.lit(0)), one)


def find_identifiers(docs: DataFrame) -> DataFrame:
    """Every pattern match of (id, text) rows with its span; a row without one gives one row of
    nulls. ``row`` tells apart rows that share an id. One row of each document with a valid identifier
    has its ``text``."""
    text = docs.select("id", F.coalesce("text", F.lit("")).alias("text"),
                       F.monotonically_increasing_id().alias("row"))
    cut = text.select("*", *(F.split("text", pattern, -1).alias(f"{kind}_gaps")
                             for kind, pattern in PATTERNS.items()))
    rows = cut.select("id", "row", "text", F.concat(*map(matches, PATTERNS)).alias("found")) \
        .select("id", "row", F.when(F.exists("found", lambda m: m["valid"]), F.col("text"))
                .alias("text"), F.posexplode_outer("found").alias("place", "found")) \
        .select("id", "row", F.when(F.col("place") == 0, F.col("text")).alias("text"), "found.*")
    so_far = Window.partitionBy("row", "kind").orderBy("nr")
    end = F.sum(F.col("gap") + F.length("match")).over(so_far)
    entity = F.lower(F.when(F.col("kind") == KINDS.index("email"), F.col("match"))
                     .otherwise(F.regexp_replace("match", "[^0-9.]", "")))
    return rows.withColumn("end", end).select(
        "id", "row", "kind", (F.col("end") - F.length("match")).alias("start"), "end", "valid",
        F.concat_ws(":", "kind", entity).alias("entity"), "text")


def terms_in(text: str) -> Column:
    """The distinct words of a text, in lower case."""
    return F.array_distinct(F.transform(
        F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), F.lower))


def places_of_terms(texts: DataFrame) -> DataFrame:
    """``row``, ``term``, ``start`` and ``end`` of every word of (row, text) rows."""
    pieces = texts.select("row", F.posexplode(F.arrays_zip(
        F.split("text", TERM, -1).alias("gap"),
        F.regexp_extract_all("text", F.lit(TERM), F.lit(0)).alias("word"))).alias("nr", "piece")) \
        .select("row", "nr", "piece.*").where("word is not null")
    end = F.sum(F.length("gap") + F.length("word")).over(Window.partitionBy("row").orderBy("nr"))
    return pieces.withColumn("end", end).select(
        "row", F.lower("word").alias("term"), (F.col("end") - F.length("word")).alias("start"),
        "end")


def shingles(text: str) -> Column:
    """Hashes of a text's distinct five-word runs; fewer words are one run."""
    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS)))

    # The words are an element of an array, so that the text is split once and not for each run.
    words = F.split(F.lower(F.trim(text)), r"\s+")
    return F.array_distinct(F.flatten(F.transform(F.array(words), runs)))


def sources_of(texts: DataFrame) -> DataFrame:
    """``row`` and ``source`` of (row, text) rows: near copies have one source.

    Texts meet in bands of minimum hashes, where each is compared with the first only.
    """
    runs = materialize(texts.select("row", shingles("text").alias("runs")), "shingles")

    def least(seed: int) -> Column:
        return F.array_min(F.transform("runs", lambda run: F.xxhash64(run, F.lit(seed))))

    bands = F.array(*(F.xxhash64(*(least(band * HASHES_A_BAND + i) for i in range(HASHES_A_BAND)))
                      for band in range(BANDS)))
    bands = materialize(runs.select("row", F.posexplode(bands).alias("band", "content")), "bands")
    first = bands.groupBy("band", "content").agg(
        F.min("row").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = bands.join(first, ["band", "content"]).where("row <> first") \
        .select("row", "first").distinct()
    copies = pairs.join(runs, "row") \
        .join(runs.select(F.col("row").alias("first"), F.col("runs").alias("others")), "first") \
        .where(F.size(F.array_intersect("runs", "others"))
               >= COPY_SIMILARITY * F.size(F.array_union("runs", "others")))
    groups = components(copies.select("row", "first")).toDF("row", "source")
    return texts.select("row").join(groups, "row", "left") \
        .select("row", F.coalesce("source", "row").alias("source"))


def entities_of(identifiers: DataFrame) -> DataFrame:
    """``row`` and ``entity``: valid identifiers, and the domains and names of e-mail addresses."""
    address = F.when(F.col("kind") == KINDS.index("email"), F.col("entity"))
    names = F.regexp_extract_all(F.substring_index(address, "@", 1), F.lit(NAME), F.lit(0))
    parts = F.concat(F.array(F.concat(F.lit("@"), F.substring_index(address, "@", -1))), names)
    return identifiers.where("valid").select("row", F.explode(F.concat(
        F.array("entity"), F.coalesce(parts, F.array().cast("array<string>")))).alias("entity")) \
        .distinct()


def by_sources(rows: DataFrame, item: str, group: str) -> DataFrame:
    """Groups of items that have the same sources, two or more: ``item``, ``group``, ``n_sources``.

    A page that lists many entities and words is so paired by group, not by item.
    """
    marks = [F.bit_xor(F.xxhash64("source", F.lit(seed))) for seed in (0, 1)]
    return rows.select("source", item).distinct().groupBy(item).agg(
        F.count("*").alias("n_sources"), marks[0].alias("a"), marks[1].alias("b")) \
        .where("n_sources > 1").select(item, F.xxhash64("n_sources", "a", "b").alias(group),
                                       "n_sources")


def disclosing_terms(docs: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Spans of terms that disclose an entity of their document: ``row``, ``start``, ``end``."""
    found = entities_of(identifiers)
    repeated = found.groupBy("entity").agg(F.count("*").alias("n")).where("n > 1")
    found = materialize(found.join(repeated, "entity", "left_semi"), "repeated-entities")
    texts = materialize(identifiers.where("text is not null").select("row", "text").join(
        found.select("row").distinct(), "row", "left_semi"), "texts-of-entities")
    sources = materialize(sources_of(texts), "sources")
    entities = found.join(sources, "row")
    entities = materialize(entities.join(by_sources(entities, "entity", "entities"), "entity")
                           .select("row", "source", "entities",
                                   F.col("n_sources").alias("with_entity")).distinct(),
                           "groups-of-entities")
    terms = materialize(texts.select("row", F.explode(terms_in("text")).alias("term"))
                        .join(sources, "row"), "terms-of-sources")
    alike = materialize(by_sources(terms, "term", "terms").drop("n_sources"), "groups-of-terms")
    both = materialize(
        entities.select("source", "entities", "with_entity").distinct()
        .join(terms.join(alike, "term").select("source", "terms").distinct(), "source")
        .groupBy("entities", "with_entity", "terms").agg(F.count("*").alias("with_both"))
        .where("with_both > 1"), "candidate-groups")
    candidates = materialize(alike.join(both.select("terms").distinct(), "terms", "left_semi")
                             .select("term"), "candidate-terms")
    if candidates.count() <= BROADCAST_TERMS:
        candidates = F.broadcast(candidates)
    copies = F.count("*") - F.count_distinct("source")
    with_term = docs.select(F.explode(terms_in("text")).alias("term")) \
        .join(candidates, "term", "left_semi").groupBy("term").agg(F.count("*").alias("n")) \
        .join(terms.groupBy("term").agg(copies.alias("copies")), "term") \
        .select("term", (F.col("n") - F.col("copies")).alias("with_term"))
    n = docs.count() - sources.agg(copies).first()[0]
    information = F.log(F.lit(n) / F.col("with_entity"))
    shared = F.log(F.lit(n) * (F.col("with_both") - 1) / F.col("with_term") / F.col("with_entity"))
    disclosing = both.join(alike, "terms").join(materialize(with_term, "frequencies"), "term") \
        .where((information > 0) & (shared >= DISCLOSURE * information)).select("entities", "term")
    marked = materialize(terms.select("row", "term").join(disclosing, "term")
                         .join(entities, ["row", "entities"], "left_semi")
                         .select("row", "term").distinct(), "disclosing-terms")
    return places_of_terms(texts.join(marked.select("row").distinct(), "row", "left_semi")) \
        .join(marked, ["row", "term"], "left_semi").select("row", "start", "end")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``id_col``, ``spans`` and ``sanitised`` of every document, whole texts searched.

    A span has ``start`` and ``end`` in code points, the end not included, and ``kind``, an index
    of ``KINDS``; spans are in order of start, then kind. A null or empty text has none.
    ``sanitised`` is the text without them, null where there are none. One row per input row,
    repeated rows and null ids too; an empty table gives an empty one. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    identifiers = materialize(find_identifiers(docs), "identifiers")
    terms = disclosing_terms(docs, identifiers).select(
        F.lit(None).cast(docs.schema["id"].dataType).alias("id"), "row",
        F.struct("start", F.lit(KINDS.index("term")).alias("kind"), "end").alias("span"),
        F.lit(None).cast("string").alias("text"))
    base = identifiers.select("id", "row", F.when(
        F.col("valid"), F.struct("start", "kind", "end")).alias("span"), "text")
    return base.unionByName(terms).groupBy("row").agg(
        F.max("id").alias(id_col), F.sort_array(F.collect_list("span")).alias("spans"),
        F.get(F.collect_list("text"), F.lit(0)).alias("text")) \
        .select(id_col, "spans", sanitise(F.col("text"), F.col("spans")).alias("sanitised"))


def sanitise(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets and terms removed.

    Where spans overlap, the text up to the furthest end goes.
    """
    def furthest(n: Column) -> Column:
        return F.coalesce(F.array_max(F.transform(
            F.slice(spans, F.lit(1), n), lambda s: s["end"])), F.lit(0))

    labels = F.array(*(F.lit("" if kind == "term" else f"[{kind}]") for kind in KINDS))
    kept = F.transform(spans, lambda s, i: F.concat(
        F.substring(text, furthest(i) + 1, F.greatest(s["start"] - furthest(i), F.lit(0))),
        F.get(labels, s["kind"])))
    return F.concat(F.array_join(kept, ""),
                    F.substring(text, furthest(F.size(spans)) + 1, F.length(text)))
