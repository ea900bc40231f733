"""Line deduplication by log templates, with DataFrame functions only.

Lines go down a tree of fixed depth: first by their number of tokens, then by
their leading tokens.  In a leaf, a token that many documents have at the same
place is part of a template, any other is a variable field.  Tokens with digits
are variable from the start.  Lines whose template recurs across documents are
dropped from all of them but the first, so that no text vanishes from the corpus
because it has copies.  Short lines and lines of mostly fields have no template;
they are dropped when the very same line recurs.

How many documents make a line recur does not depend on the size of the corpus:
what goes from a small one also goes from a larger one that holds it.  A long line
is a passage, and recurs from two documents on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelog.llm.storage import stored

LEADING_TOKENS = 3
SHORTEST_LINE = 5
DOCUMENTS = 3  # a line recurs in so many documents
LONG_BYTES = 200  # about 35 English words, or 65 signs of a script without spaces
LONG_DOCUMENTS = 2
CONSTANT = 0.75  # of a template's words; fields with digits do not count
MOST_FIELDS = 0.5
FIELD = "<*>"


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n")


def masked(line: Column) -> Column:
    """The line with every token that holds a digit replaced by a field mark."""
    trimmed = F.trim(line)
    return F.when(trimmed.rlike("[0-9]"), F.regexp_replace(trimmed, r"(?<!\S)[^\s\d]*+\d\S*", FIELD)).otherwise(trimmed)


def _leaf(line: Column) -> Column:
    """The leaf of a masked line: its number of tokens and its leading tokens; null for a short line or one of mostly fields."""
    def occurrences(sign: str) -> Column:
        return (F.length(line) - F.length(F.replace(line, F.lit(sign), F.lit("")))) / len(sign)

    size = occurrences(" ").cast("int") + 1
    constant = occurrences(FIELD) <= MOST_FIELDS * size
    return F.when((size >= SHORTEST_LINE) & constant, F.xxhash64(size, F.substring_index(line, " ", LEADING_TOKENS)))


def _keys(lines: Column) -> Column:
    """For each line its ``leaf``, the hash ``line`` and whether it is ``long``.

    The hash is that of the masked line, or of the line as it is when it has no leaf.
    """
    both = F.transform(lines, lambda x: F.struct(F.trim(x).alias("text"), masked(x).alias("masked")))
    placed = F.transform(both, lambda x: F.struct(x["text"], x["masked"], _leaf(x["masked"]).alias("leaf")))
    chosen = F.transform(placed, lambda x: F.struct(F.when(x["leaf"].isNull(), x["text"]).otherwise(x["masked"]).alias("text"), x["leaf"]))
    return F.transform(
        chosen,
        lambda x: F.struct(
            F.xxhash64(x["text"]).alias("line"), x["leaf"].alias("leaf"), (F.octet_length(x["text"]) >= LONG_BYTES).alias("long")
        ),
    )


def _line_keys(docs: DataFrame) -> DataFrame:
    """(doc_id, line, leaf, long) for each distinct line of each document; blank lines have none."""
    filled = F.filter(lines_of(F.col("text")), lambda x: x.rlike(r"[^\s\p{Z}]"))
    lines = F.array_distinct(_keys(filled))
    return docs.where("doc_id is not null").select("doc_id", F.explode(lines).alias("k")).select("doc_id", "k.*")


def recurring_lines(docs: DataFrame, keys: DataFrame, documents: int = DOCUMENTS) -> DataFrame:
    """Hashes (``line``) of the lines that at least ``documents`` documents share, as they are or by their template.

    ``keeper`` is the smallest ``doc_id`` that holds the line or another of its template.
    """
    counted = keys.groupBy("leaf", "line").agg(
        F.count("*").alias("documents"), F.min("doc_id").alias("keeper"), F.bool_or("long").alias("long")
    )
    counted = stored(counted, "line-counts")
    enough = F.when(F.col("long"), min(documents, LONG_DOCUMENTS)).otherwise(documents)
    whole = counted.where(F.col("documents") >= enough).select("line", "keeper")

    # Leaves where lines differ: read their tokens and find the variable fields.
    several = counted.groupBy("leaf").agg(F.sum("documents").alias("n"), F.count("*").alias("kinds"))
    several = several.where(F.col("leaf").isNotNull() & (F.col("n") >= documents) & (F.col("kinds") > 1)).select("leaf")
    open_lines = counted.join(several, "leaf", "left_semi")
    texts = docs.where("doc_id is not null").select(F.explode(F.array_distinct(F.transform(lines_of(F.col("text")), masked))).alias("text"))
    texts = texts.select("text", F.xxhash64("text").alias("line"), _leaf(F.col("text")).alias("leaf")).where("leaf is not null")
    tokens = (
        texts.join(several, "leaf", "left_semi").dropDuplicates(["line"]).join(open_lines, ["leaf", "line"])
        .select("leaf", "line", "documents", "keeper", F.posexplode(F.split("text", " ")).alias("place", "token"))
    )
    tokens = stored(tokens.withColumn("token", F.xxhash64("token")), "line-tokens")
    common = tokens.groupBy("leaf", "place", "token").agg(F.sum("documents").alias("n")).where(F.col("n") >= documents)
    word = F.col("token") != F.xxhash64(F.lit(FIELD))
    constants = tokens.join(common, ["leaf", "place", "token"]).groupBy("leaf", "line").agg(
        F.max("documents").alias("documents"), F.max("keeper").alias("keeper"), F.count_if(word).alias("kept"),
        F.sum(F.xxhash64("place", "token").cast("decimal(38,0)")).alias("template"),
    )
    sizes = tokens.groupBy("line").agg(F.count_if(word).alias("words"))
    templates = constants.join(sizes, "line").where(F.col("kept") >= CONSTANT * F.col("words"))
    recurring = templates.groupBy("leaf", "template").agg(F.sum("documents").alias("n"), F.min("keeper").alias("keeper"))
    recurring = recurring.where(F.col("n") >= documents)
    alike = templates.drop("keeper").join(recurring, ["leaf", "template"]).select("line", "keeper")
    return whole.unionByName(alike).groupBy("line").agg(F.min("keeper").alias("keeper"))


def drop_recurring_lines(docs: DataFrame, documents: int = DOCUMENTS) -> DataFrame:
    """Each document without the lines that recur, themselves or by their template, in ``documents`` documents or more.

    Returns ``doc_id``, ``text`` and ``dropped``, the number of lines that went.
    A recurring line stays in the document with the smallest ``doc_id``.  Lines
    of 200 bytes or more recur from two documents on.  Blank lines always stay.
    A null text becomes an empty one; rows without ``doc_id`` are returned
    unchanged and do not count; rows that share one count as several documents.
    """
    keys = stored(_line_keys(docs), "line-keys")
    recurring = recurring_lines(docs, keys, documents)
    lost = keys.join(recurring, "line").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    marked = lost.groupBy("doc_id").agg(F.collect_set("line").alias("recurring"))
    lines = F.arrays_zip(lines_of(F.col("text")).alias("text"), _keys(lines_of(F.col("text"))).alias("key"))
    some = docs.select("doc_id", "text").join(marked, "doc_id", "left")
    kept = F.filter(lines, lambda x: ~F.array_contains("recurring", x["key"]["line"]))
    whole = F.coalesce(F.col("text").cast("string"), F.lit(""))
    cut = some.withColumn("kept", F.when(F.col("recurring").isNotNull(), kept))
    return cut.select(
        "doc_id",
        F.when(F.col("kept").isNull(), whole).otherwise(F.array_join(F.transform("kept", lambda x: x["text"]), "\n")).alias("text"),
        F.when(F.col("kept").isNull(), 0).otherwise(F.size(lines_of(F.col("text"))) - F.size("kept")).alias("dropped"),
    )
