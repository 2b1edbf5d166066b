"""Personal data: fixed formats, and more identifiers found by bootstrapped context patterns.

Emails, IP addresses, card and phone numbers have formats of their own. Other identifiers are
known by the label before them ("token = ...", "Kundennummer: ...") or by the one to three words
before or after them ("my passport number is ..."). Entities that are certain by their form are
the seeds. These patterns and their values make a graph: a pattern gains confidence from the share
of its values that are believed, a value from its patterns, and after a few rounds the values of
confident patterns are identifiers too, whatever their form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "labelled")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match of these two ends with its run of digits, so none can start inside a run.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARK = re.compile("[:=]")
NOISE = " \t\r\n\"'`*$%&#!?.,;()[]{}<>|"
#: Short groups of digits and capitals with single spaces between them, the last with a digit.
GROUPS = r"""[A-Z0-9]{2,5}(?:\x20[A-Z0-9]{2,5}){0,8}\x20(?=[A-Z]*[0-9])[A-Z0-9]{2,5}(?![^\s"'`<>.,;:!?)\]}])"""
VALUE = re.compile(rf"""[\s"'`*$%&#!(\[{{<]*({GROUPS}|[^\s"'`<>]+)""")
NUMBERED = re.compile(rf"""(?<![^\s"'`<>(\[{{])(?:{GROUPS}|[^\s"'`<>0-9]*+[0-9][^\s"'`<>]*)""")
LABEL_CHARS = 60
MOST_WORDS = 3
LEAST_SPECIFIC = 0.2
ROUNDS = 5
MOST_BROADCAST = 1_000_000


def luhn(digits: str) -> bool:
    total = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
    return total % 10 == 0


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def format_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, number of the kind and end of every match of a fixed format; leftmost, apart within a kind."""
    last = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            last = m.end()
            yield start, 0, last
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            yield m.start(), 1, m.end()
    for m in CARD.finditer(text):
        if 14 <= len(d := digits(m[0])) <= 19 and luhn(d):
            yield m.start(), 2, m.end()
    for m in PHONE.finditer(text):
        if 10 <= len(digits(m[0])) <= 15:
            yield m.start(), 3, m.end()


def certain(value: str) -> bool:
    """Long strings that mix letters and digits are keys by their form."""
    return len(value) >= 20 and value.isalnum() and any(map(str.isdigit, value)) and any(map(str.isalpha, value))


def labelled_values(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[str, str, int, int, bool, bool]]:
    """Label, value, start, end, seed and fresh (not yet a span) of every value behind a colon or equals sign."""
    for m in MARK.finditer(text):
        before = text[max(0, m.start() - LABEL_CHARS):m.start()].rstrip(NOISE)
        label = before[max(map(before.rfind, " \t\n\"'")) + 1:].strip(NOISE).lower()
        value = VALUE.match(text, m.end())
        if not label or not value:
            continue
        start, core = value.start(1), value[1].rstrip(NOISE + ":=")
        if core:
            end = start + len(core)
            spanned = any(a < end and b > start for a, _, b in known)
            yield label + m[0], core, start, end, spanned or certain(core), not spanned and len(core) >= 6 and any(map(str.isdigit, core))


def context_patterns(text: str, start: int, end: int) -> Iterator[str]:
    """The one to three words before, and those after, what stands from `start` to `end`, on the same line."""
    before = text[max(0, start - LABEL_CHARS):start].rpartition("\n")
    after = text[end:end + LABEL_CHARS].partition("\n")
    ahead, behind = before[2].split(), after[0].split()
    if start > LABEL_CHARS and not before[1]:  # the outermost word may be cut
        ahead = ahead[1:]
    if end + LABEL_CHARS < len(text) and not after[1]:
        behind = behind[:-1]
    ahead, behind = ([w for x in words if (w := x.strip(NOISE + ":=").lower())] for words in (ahead, behind))
    for k in range(1, MOST_WORDS + 1):
        if k <= len(ahead):
            yield " ".join(ahead[-k:]) + " _"
        if k <= len(behind):
            yield "_ " + " ".join(behind[:k])


def pattern_values(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[str, str, int, int, bool, bool]]:
    """What `labelled_values` yields, and the same by surrounding words for formats, labelled values and words with digits."""
    covered = bytearray(len(text))
    places = {(start, end): (True, False) for start, _, end in known}
    for start, end in places:
        covered[start:end] = b"\1" * (end - start)
    for found in labelled_values(text, known):
        yield found
        start, end, seed, fresh = found[2:]
        if fresh and 1 not in covered[start:end]:
            places[start, end] = seed, fresh
            covered[start:end] = b"\1" * (end - start)
    for m in NUMBERED.finditer(text):
        core = m[0].rstrip(NOISE + ":=")
        start = m.start() + len(core) - len(core := core.lstrip(NOISE))
        if len(core) >= 6 and 1 not in covered[start:start + len(core)]:
            places[start, start + len(core)] = certain(core), True
    for (start, end), (seed, fresh) in places.items():
        for pattern in context_patterns(text, start, end):
            yield pattern, text[start:end], start, end, seed, fresh


def scan(docs: DataFrame) -> DataFrame:
    """`docs` (id, place, text) with formats and labelled values instead of text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            spans, values = [], []
            for text in b["text"]:
                text = text.as_py() or ""
                found = sorted(format_spans(text))
                spans.append([dict(zip(("start", "kind", "end"), s)) for s in found])
                values.append([dict(zip(("label", "value", "start", "end", "seed", "fresh"), v)) for v in pattern_values(text, found)])
            yield pa.RecordBatch.from_arrays([b["id"], b["place"], pa.array(spans, span), pa.array(values, value)], ["id", "place", "base", "found"])

    span = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
    value = pa.list_(pa.struct([("label", pa.string()), ("value", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                ("seed", pa.bool_()), ("fresh", pa.bool_())]))
    return docs.mapInArrow(find, f"id {docs.schema['id'].dataType.simpleString()}, place bigint, base array<struct<start:bigint,kind:int,end:bigint>>, "
                           "found array<struct<label:string,value:string,start:bigint,end:bigint,seed:boolean,fresh:boolean>>")


def common_patterns(found: DataFrame, texts: DataFrame, support: int) -> DataFrame:
    """Surrounding words of `found` whose rarest word mostly stands elsewhere in `texts` (text), so that they say nothing."""
    often = (found.where(F.col("label").startswith("_ ") | F.col("label").endswith(" _")).groupBy("label").agg(F.count("*").alias("times"))
             .where(F.col("times") >= support).withColumn("word", F.explode(F.array_remove(F.split("label", " "), "_"))).checkpoint())
    sought = often.select("word").distinct()
    sought = F.broadcast(sought) if sought.count() <= MOST_BROADCAST else sought
    words = texts.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("word")).select(F.btrim("word", F.lit(NOISE + ":=")).alias("word"))
    counts = words.join(sought, "word", "left_semi").groupBy("word").agg(F.count("*").alias("all"))
    return (often.join(counts, "word").groupBy("label").agg(F.min("all").alias("all"), F.first("times").alias("times"))
            .where(F.col("times") < LEAST_SPECIFIC * F.col("all")).select("label").checkpoint())


def confident_labels(found: DataFrame, confidence: float, support: int) -> DataFrame:
    """Labels and other patterns of `found` (label, value, seed) that `support` or more distinct values bear out."""
    edges = found.groupBy("label", F.xxhash64("value").alias("value")).agg(F.max("seed").cast("double").alias("seed")).checkpoint()
    belief = edges.withColumn("belief", F.col("seed"))
    for turn in range(ROUNDS):
        labels = belief.groupBy("label").agg((F.sum("belief") / (F.count("*") + 1)).alias("trust"), F.count("*").alias("n")).checkpoint()
        if turn + 1 < ROUNDS:
            small = F.broadcast(labels) if labels.count() <= MOST_BROADCAST else labels
            values = edges.join(small, "label").where(F.col("n") >= support).groupBy("value").agg(F.max("trust").alias("trust"))
            values = values.withColumn("trust", F.when(F.col("trust") >= confidence, 1.0).otherwise(F.col("trust")))
            belief = edges.join(values, "value", "left").withColumn("belief", F.greatest("seed", F.coalesce("trust", F.lit(0.0))))
    return labels.where((F.col("trust") >= confidence) & (F.col("n") >= support)).select("label").checkpoint()


def find_personal_data(docs: DataFrame, confidence: float = 0.8, support: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: its id and `spans`, an array of (start, kind, end) by start.

    Offsets count code points; kind is a number in `KINDS`. A null text is empty. Repeated rows
    have the same spans; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("place"), F.col(text_col).alias("text"))
    seen = scan(rows).checkpoint()
    found = seen.select("place", F.explode("found").alias("f")).select("place", "f.*")
    labels = confident_labels(found.join(common_patterns(found, rows, support), "label", "left_anti"), confidence, support)
    labels = F.broadcast(labels) if labels.count() <= MOST_BROADCAST else labels
    more = (found.where("fresh").join(labels, "label").groupBy("place")
            .agg(F.collect_set(F.struct("start", F.lit(KINDS.index("labelled")).alias("kind"), "end")).alias("more")))
    spans = F.sort_array(F.when(F.col("more").isNull(), F.col("base")).otherwise(F.concat("base", "more")))
    return seen.join(more, "place", "left").select(F.col("id").alias(id_col), spans.alias("spans"))
