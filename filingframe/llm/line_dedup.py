"""Removing lines that repeat an earlier line, exactly or within a few edits.

Equal lines meet by their hash. For the rest a segment-partition join finds
candidates: a line is cut into one segment more than the allowed edits, so a line
within that distance holds at least one segment unchanged, and only near its own
place and at lines of almost the same length. A segment that very many lines share
says little; such lines meet by all of their text but as many pieces as there can be
edits. The distance of candidates is then computed within a band of that width.
"""

from __future__ import annotations

from itertools import combinations, pairwise, product
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingframe.llm.components import written

MAX_EDITS = 2
MIN_CHARS = 24
# Lines of so many consecutive lengths are indexed together; at least twice the edits.
WIDTH = 8
# A segment found in more lines than this is too common to compare all of them.
CROWD = 100


def _split(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def document_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, line, n) of every line with a word, trimmed of outer white space.

    Lines are trimmed and measured before they become rows: later steps use both many
    times over and find them computed.
    """
    trimmed = F.transform(_split(docs["text"]), lambda x: F.btrim(x, F.lit(" \t\r\x0b\x0c")))
    sized = F.transform(trimmed, lambda x: F.struct(x.alias("line"), F.length(x).alias("n")))
    lines = docs.select(docs["doc_id"], F.posexplode(sized).alias("line_no", "row"))
    return lines.select("doc_id", "line_no", "row.line", "row.n").filter("n > 0")


def _line_id(line: Column, n: Column) -> Column:
    """58 bits of the line's hash under 6 bits of its length, so that ids alone show lines too long or short."""
    return F.xxhash64(line).bitwiseAND(F.lit((1 << 58) - 1)) + F.shiftleft((n % 64).cast("long"), 58)


def _may_match(indexed: Column, probing: Column, max_edits: int) -> Column:
    """Whether two line ids allow so few edits; of both orders of a pair only one passes.

    The longer line probes; of equally long ones, that with the larger id.
    """
    more = (F.shiftrightunsigned(probing, 58) - F.shiftrightunsigned(indexed, 58) + 64) % 64
    return (more <= max_edits) & ((more > 0) | (indexed < probing))


def _key(line: Column, n: Column, base: Column, i: int, max_edits: int, move: int = 0) -> Column:
    """Hash of segment i of a line, for lines of `base` to `base` + WIDTH - 1 characters.

    Segments of the first half lie at a distance from the start of the line, the others
    from its end, so that lines of different length find each other. `move` looks that
    many characters further on.
    """
    size = F.floor(base / (max_edits + 1)).cast("int")
    start = size * i if 2 * i <= max_edits else n - size * (max_edits + 1 - i)
    return F.xxhash64(base, F.lit(i), F.substring(line, start + (move + 1), size))


def index_keys(line: Column, n: Column, max_edits: int) -> Column:
    """Keys under which a line is found: its length class with each of its segments."""
    return F.array(*(_key(line, n, n - n % WIDTH, i, max_edits) for i in range(max_edits + 1)))


def _shorter_classes(n: Column, max_edits: int) -> tuple[Column, Column]:
    """Length classes of lines as long as this one or up to `max_edits` shorter; they can be one."""
    return tuple(m - m % WIDTH for m in (n - max_edits, n))


def probe_keys(line: Column, n: Column, max_edits: int) -> Column:
    """Keys that find every indexed line within `max_edits` edits that is not longer.

    Of the segments of such a line at least one is unchanged and has at most as many edits
    before it as there are segments before it, and so for those after it; that bounds how
    far it can have moved.
    """
    def keys(base: Column) -> Column:
        return F.array(*(_key(line, n, base, i, max_edits, move) for i in range(max_edits + 1)
                         for far in [min(i, max_edits - i)] for move in range(-far, far + 1)))

    low, high = _shorter_classes(n, max_edits)
    return F.when(low == high, keys(low)).otherwise(F.concat(keys(low), keys(high)))


def _rest_keys(lines: DataFrame, classes: Column, max_edits: int, reach: int = 0) -> DataFrame:
    """(id, letters, key): hashes of each line without `max_edits` of its pieces, for every choice of those.

    Text before the first piece left out is taken from the start of the line and text
    after the last one from its end; what lies between can have moved by `reach` characters.
    """
    edits = max(max_edits, 1)
    pieces, choices = edits + 3, []
    for out in combinations(range(pieces), edits):
        between = [(a + 1, b) for a, b in pairwise(out) if b > a + 1]
        for moves in product(range(-reach, reach + 1), repeat=len(between)):
            runs = [(0, out[0], 0), *((a, b, move) for (a, b), move in zip(between, moves, strict=True))]
            choices.append(F.struct(
                F.lit(str(out)).alias("out"), F.lit(pieces - 1 - out[-1]).alias("tail"),
                F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in zip(("a", "b", "move"), run, strict=True)))
                          for run in runs)).alias("runs")))
    rows = lines.select("id", "letters", "line", "n", F.explode(F.array_distinct(classes)).alias("base")).select(
        "*", F.explode(F.array(*choices)).alias("choice"))
    size, choice = F.floor(F.col("base") / pieces).cast("int"), F.col("choice")
    kept = F.transform(choice["runs"], lambda run: F.substring(
        "line", size * run["a"] + run["move"] + 1, size * (run["b"] - run["a"])))
    tail = F.substring("line", F.col("n") - size * choice["tail"] + 1, size * choice["tail"])
    return rows.select("id", "letters", F.xxhash64("base", choice["out"], kept, tail).alias("key")).distinct()


def _letters(line: Column) -> Column:
    """How often each letter from a to z occurs."""
    return F.array(*(F.length(line) - F.length(F.replace(line, F.lit(x), F.lit(""))) for x in ascii_lowercase))


def _letters_near(a: Column, b: Column, max_edits: int) -> Column:
    """Whether letter counts allow so few edits: one edit changes two of them by one at most."""
    apart = F.zip_with(a, b, lambda x, y: F.abs(x - y))
    return F.aggregate(apart, F.lit(0), lambda total, x: total + x) <= 2 * max_edits


def repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS,
                   crowd: int = CROWD) -> DataFrame:
    """(doc_id, line_no, first_doc_id, first_line_no, edits) of every line to remove.

    A line goes when an earlier one, by (doc_id, line_no), is equal to it or, from
    `min_chars` characters on, within `max_edits` single-character edits. Lines are
    compared without outer white space; lines without a word stay. Null and empty texts
    have no lines; rows with a null doc_id come before all others. Rows that repeat a
    doc_id count as one document. Columns other than doc_id and text are ignored.
    `crowd` changes how lines are looked up, not which are found.
    """
    lines = document_lines(docs)
    place, line, n = F.struct("doc_id", "line_no"), F.col("line"), F.col("n")
    own = {"id": _line_id(line, n), "check": F.xxhash64("line", F.lit("again"))}
    lines, compared = lines.withColumns(own), n >= min_chars
    marked = written(lines.select(
        "doc_id", "line_no", "id", "check", F.when(compared, index_keys(line, n, max_edits)).alias("index"),
        F.when(compared, probe_keys(line, n, max_edits)).alias("probe")), "lines")
    firsts = written(marked.groupBy("id", "check").agg(F.min(place).alias("first")), "first-lines")

    # Candidates travel as line ids; two lines with one id are told apart by `check` below.
    def keyed(df: DataFrame, keys: Column) -> DataFrame:
        return df.select("id", F.explode(keys).alias("key"))

    index, probe = keyed(marked, F.col("index")), keyed(marked, F.col("probe"))
    may_match = _may_match(F.col("id"), F.col("other"), max_edits)
    common = written(index.groupBy("key").count().filter(F.col("count") > crowd).select("key"), "common-keys")
    pairs = written(index.join(common, "key", "left_anti").distinct().join(
        probe.distinct().withColumnRenamed("id", "other"), "key").filter(may_match).select(
        "id", "other").distinct(), "line-pairs")
    crowded = written(keyed(marked, F.concat("index", "probe")).join(common, "key", "left_semi")
                      .select("id").distinct(), "crowded-lines")

    wanted = pairs.select("id").union(pairs.select("other")).union(crowded).distinct()
    # The text of a line comes from its first place alone, so that copies of a common line don't meet.
    texts = written(lines.filter(compared).select("id", "check", place.alias("first"), "line", "n").join(
        firsts.join(wanted, "id", "left_semi"), ["id", "check", "first"]).dropDuplicates(["id", "check"]),
        "candidate-lines")
    rest = texts.join(crowded, "id", "left_semi").withColumn("letters", _letters(line))
    found_by = _rest_keys(rest, F.array(n - n % WIDTH), max_edits)
    looks_for = _rest_keys(rest, F.array(*_shorter_classes(n, max_edits)), max_edits, max(max_edits - 1, 0))
    looks_for = looks_for.withColumnsRenamed({"id": "other", "letters": "other_letters"})
    pairs = pairs.union(written(found_by.join(looks_for, "key").filter(
        may_match & _letters_near(F.col("letters"), F.col("other_letters"), max_edits)).select(
        "id", "other").distinct(), "crowded-pairs"))

    one, two = texts.alias("one"), texts.alias("two")
    near = pairs.join(one, F.col("one.id") == pairs["id"]).join(two, F.col("two.id") == F.col("other")).select(
        F.levenshtein("one.line", "two.line", max_edits).alias("edits"),
        F.when(F.col("one.first") > F.col("two.first"), F.struct("one.id", "one.check"))
        .otherwise(F.struct("two.id", "two.check")).alias("later"),
        F.least("one.first", "two.first").alias("first")
    ).filter("edits >= 0").groupBy("later.id", "later.check").agg(F.min(F.struct("first", "edits")).alias("near"))

    known = firsts.join(near, ["id", "check"], "left")
    found = marked.select("doc_id", "line_no", "id", "check").join(known, ["id", "check"]).withColumn("place", place)
    source = F.when(F.col("place") > F.col("first"), F.struct("first", F.lit(0).alias("edits"))
                    ).otherwise(F.col("near"))
    return found.withColumn("source", source).filter("source is not null").select(
        "doc_id", "line_no", F.col("source.first.doc_id").alias("first_doc_id"),
        F.col("source.first.line_no").alias("first_line_no"), F.col("source.edits").alias("edits"))


def drop_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """The documents without lines that repeat an earlier one.

    Documents of which no word is left go, documents without words stay as they are.
    A column n_chars, if there is one, follows the new text.
    """
    gone = repeated_lines(docs, **options).groupBy(F.col("doc_id").alias("gone_id")).agg(
        F.collect_set("line_no").alias("gone"))
    joined = docs.join(gone, docs["doc_id"].eqNullSafe(gone["gone_id"]), "left")
    lines = F.filter(_split(docs["text"]), lambda _, i: ~F.array_contains(gone["gone"], i))
    text = F.when(gone["gone"].isNull(), docs["text"]).otherwise(F.array_join(lines, "\n"))
    values = {c: docs[c] for c in docs.columns} | {"text": text}
    if "n_chars" in values:
        values["n_chars"] = F.when(gone["gone"].isNull(), docs["n_chars"]).otherwise(
            F.length(text)).cast(docs.schema["n_chars"].dataType)
    return joined.filter(gone["gone"].isNull() | text.rlike(r"\S")).select(
        *(v.alias(c) for c, v in values.items()))
