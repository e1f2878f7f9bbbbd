"""Remove passages of several lines that occur again anywhere in the corpus.

Documents are cut into chunks of two or more lines where the content says so: a
rolling hash runs over the hashes of each two neighbouring lines, and a chunk ends at
each local minimum. So equal passages are cut alike whatever stands before them.

1. Chunks whose hash occurs earlier are copies.
2. A passage goes on beyond its whole chunks, or is shorter than one. It is followed line
   by line: every two neighbouring lines outside the copied chunks are looked up as well.
3. The bytes of what is to be removed are compared with its first occurrence.

The first occurrence, by document and position, stays; the lines of the others are removed.
Only hashes and positions move between executors until the bytes are compared. At least
one occurrence of every line stays. Blank lines go with the line before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from razao.operators.keys import pin

BLANK = " \t\r\n"


def visible_lines(text: Column) -> Column:
    """The text cut before each line with visible characters; joined by line breaks the parts give the text again.

    Only the first part can be blank, if the text begins with blank lines.
    """
    return F.split(text, r"\n(?=[ \t\r]*[^ \t\r\n])", -1)


def _row_id(docs: DataFrame) -> Column:
    """Equal rows are one document; different texts with the same ``doc_id`` are not."""
    return F.struct(docs["doc_id"].alias("doc"), F.xxhash64(docs["text"]).alias("text"))


def _passage(at: Column, n: Column) -> Column:
    """``n`` of the ``lines`` from position ``at``; blank lines between them count, those after them don't."""
    lines = F.col("lines")
    return F.concat(F.array_join(F.slice(lines, at + 1, n - 1), "\n"), F.lit("\n"), F.substring_index(lines[at + n - 1], "\n", 1))


def line_passages(docs: DataFrame) -> DataFrame:
    """The chunks of each document and all pairs of its neighbouring lines.

    Returns ``id``, ``at`` (the first line's position), ``n`` (lines), ``chunk`` (or pair) and ``hash``.
    """
    lines = docs.where(F.col("doc_id").isNotNull()).select(_row_id(docs).alias("id"), visible_lines(docs["text"]).alias("lines"))
    size = F.size("lines")
    hashed = lines.where(size > 1).withColumn("hashes", F.transform("lines", lambda line: F.xxhash64(F.substring_index(line, "\n", 1))))
    rolling = F.zip_with(F.slice("hashes", F.lit(1), size - 1), F.slice("hashes", F.lit(2), size - 1), lambda a, b: F.xxhash64(a, b))
    rolled = hashed.withColumn("rolling", rolling)

    def is_minimum(i: Column) -> Column:
        r = F.col("rolling")
        return (r[i] < r[i - 1]) & (r[i] <= r[i + 1])

    # A minimum is never next to another one, so each chunk has two lines at least.
    ends = F.when(size > 3, F.filter(F.sequence(F.lit(1), size - 3), is_minimum)).otherwise(F.array().cast("array<int>"))
    cut = rolled.withColumn("starts", F.concat(F.array(F.lit(0)), F.transform(ends, lambda i: i + 1)))

    def passage(at: Column, n: Column, chunk: bool) -> Column:
        begins = F.btrim(F.col("lines")[at], F.lit(BLANK)) != ""  # blank lines at the start of a text belong to no passage
        return F.struct(at.alias("at"), n.alias("n"), F.lit(chunk).alias("chunk"), F.when(begins, F.xxhash64(_passage(at, n))).alias("hash"))

    following = F.concat(F.slice("starts", F.lit(2), F.size("starts")), F.array(size))
    chunks = F.zip_with("starts", following, lambda a, b: passage(a, b - a, True))
    pairs = F.transform(F.sequence(F.lit(0), size - 2), lambda i: passage(i, F.lit(2), False))
    return cut.select("id", F.inline(F.concat(chunks, pairs))).where("hash is not null")


def _copies(passages: DataFrame, overlap: int) -> DataFrame:
    """Passages whose hash occurs earlier; in one document up to ``overlap`` lines further on they are no copy."""
    firsts = passages.groupBy("hash").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("times")).where("times > 1")
    kept = (F.col("id") == F.col("first.id")) & (F.col("at") <= F.col("first.at") + overlap)
    return passages.join(pin(firsts.select("hash", "first"), "first-passages"), "hash").where(~kept)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row for each document with repeated passages: ``id`` and the positions ``gone`` of their lines."""
    passages = pin(line_passages(docs), "passages")
    chunks = pin(_copies(passages.where("chunk"), 0), "copied-chunks")
    inside = chunks.select("id", F.explode(F.sequence(F.col("at"), F.col("at") + F.col("n") - 2)).alias("at"))
    # In a run of equal lines the second pair overlaps the first one and is no copy of it.
    pairs = _copies(passages.where("not chunk").join(inside, ["id", "at"], "left_anti"), 1)
    copies = pin(chunks.unionByName(pairs).select("id", "at", "n", "hash", "first"), "copies")

    # Equal bytes: the least and the greatest text of a hash are the same. Each task compares its own texts first.
    firsts = copies.select("first.id", "first.at", "n", "hash").distinct()
    wanted = copies.select("id", "at", "n", "hash").unionByName(firsts)
    by_document = wanted.groupBy("id").agg(F.collect_set(F.struct("at", "n", "hash")).alias("passages"))
    source = docs.where(F.col("doc_id").isNotNull()).select(_row_id(docs).alias("id"), "text")
    texts = source.join(by_document, "id").select(visible_lines(F.col("text")).alias("lines"), "passages")
    compared = texts.select(F.inline(F.transform("passages", lambda p: F.struct(p["hash"].alias("hash"), _passage(p["at"], p["n"]).alias("text")))))
    equal = compared.groupBy("hash").agg(F.min("text").alias("least"), F.max("text").alias("greatest")).where("least = greatest")
    gone = copies.join(pin(equal.select("hash"), "equal-passages"), "hash", "left_semi")
    positions = F.flatten(F.collect_list(F.sequence(F.col("at"), F.col("at") + F.col("n") - 1)))
    return gone.groupBy("id").agg(F.array_distinct(positions).alias("gone"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the same columns and rows, repeated passages cut out of ``text``.

    A text that consists of repeated passages alone becomes empty. NULL texts and
    rows without ``doc_id`` stay as they are. Repeated rows count as one document and
    are treated alike; different texts with the same ``doc_id`` are different documents.
    """
    gone = repeated_passages(docs)

    def rest(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone["gone"])
        return F.array_join(F.transform(left, lambda i: lines[i]), "\n")

    # The array of one element lets the text be split once, not once for each line.
    left = F.transform(F.array(visible_lines(docs["text"])), rest)[0]
    text = F.when(gone["gone"].isNull(), docs["text"]).otherwise(F.regexp_replace(left, r"\A[ \t\r\n]++\z", ""))
    return docs.join(gone, _row_id(docs) == gone["id"], "left").select(
        *[text.alias(c) if c == "text" else docs[c] for c in docs.columns]
    )
