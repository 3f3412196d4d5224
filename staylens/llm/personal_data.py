"""Find personal data in texts: fixed formats, and identifiers that stand in the same contexts.

E-mail addresses, IP addresses, card numbers and phone numbers have formats of
their own. They, and long hexadecimal keys, are the seeds of a bootstrapped
extraction: each identifier-like string and the two words before it form an
edge of a pattern-instance graph. A pattern's confidence is the share of its
instances that are known; an unknown instance becomes known as far as
confident patterns surround it. After a few rounds over the whole corpus, the
patterns with enough distinct seeds and a high confidence mark every other
instance in their place as an identifier.

Null and empty texts have no spans. Offsets count code points and ends are
exclusive. Rows that repeat a doc_id, or have none, each keep the spans of their
own text. Empty tables give empty results. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import checkpoint_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KINDS = ("email", "ip", "card", "phone")
FOUND = "id"  # kind of the spans that contexts reveal
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't begin within a run of digits: what fails at its start fails in all of it.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_+/=-")
TOKEN_END = re.compile(r"[0-9][A-Za-z0-9_+/=-]*")
HEX_KEY = re.compile(r"(?=[0-9]*[a-fA-F])[0-9a-fA-F]{32,}")
Span = tuple[str, int, int]


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from each @ outwards, so that long runs of letters cost no more than their length."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def find_formats(text: str) -> list[Span]:
    """Spans of the fixed formats, by kind and then start."""
    spans: list[Span] = [("email", *span) for span in find_emails(text)]
    for match in ADDRESS.finditer(text):
        parts = [part.lstrip("0") for part in match.group().split(".")]
        if all(len(part) < 4 and int(part or 0) <= 255 for part in parts):
            spans.append(("ip", *match.span()))
    for match in NUMBER.finditer(text):
        if match.end() - match.start() >= 16:
            digits = match.group().replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *match.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum("0" <= c <= "9" for c in m.group()) <= 15]
    return spans


def words_before(text: str, stop: int, n: int) -> list[str]:
    """The last n words before a place, in lower case. Looks further back only where words are long."""
    reach = 80
    words = text[max(0, stop - reach) : stop].split()
    while len(words) <= n and reach < stop:
        reach *= 4
        words = text[max(0, stop - reach) : stop].split()
    return [word.lower() for word in words[-n:]]


def find_instances(text: str, spans: list[Span]) -> list[dict]:
    """Identifier-like strings with the two words before them; known marks the seeds."""
    covered = sorted((start, stop) for _, start, stop in spans)
    places = [(start, stop, True) for start, stop in covered]
    at = done = 0
    while match := TOKEN_END.search(text, at):
        start, at = match.start(), match.end()
        while start > done and text[start - 1] in TOKEN_SIGNS:
            start -= 1
        done = at
        value = text[start:at]
        if len(value) >= 8 and sum("0" <= c <= "9" for c in value) >= 4:
            places.append((start, at, HEX_KEY.fullmatch(value) is not None))
    out, edge = [], -1
    for start, stop, known in sorted(places, key=lambda p: (p[0], -p[1])):
        if start < edge or any(a < stop and start < b and (a, b) != (start, stop) for a, b in covered):
            continue
        edge = stop
        words = [w for w in (word.strip("\"'([{<:,.;") for word in words_before(text, start, 3)) if w][-2:]
        if len(words) == 2 and not any(c.isdigit() for c in "".join(words)):
            digest = hashlib.blake2b(text[start:stop].encode("utf-8", "replace"), digest_size=8).digest()
            out.append({"pattern": " ".join(words), "instance": int.from_bytes(digest, "little", signed=True),
                        "start": start, "stop": stop, "known": known, "fixed": (start, stop) in covered})
    return out


def scan_texts(docs: DataFrame) -> DataFrame:
    """One pass over all texts: doc_id, hash of the text, spans of the fixed formats and identifier-like strings."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = find_formats(text) if text else []
                found = find_instances(text, spans) if text else []
                rows.append(([{"kind": k, "start": a, "stop": b} for k, a, b in spans], found))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "hash": batch["hash"], "spans": [r[0] for r in rows], "found": [r[1] for r in rows]})

    span = "start: int, stop: int"
    text = docs["text"].cast("string")
    return docs.select(F.col("doc_id").cast("bigint"), text.alias("text"), F.xxhash64(text).alias("hash")).mapInPandas(
        run, f"doc_id bigint, hash bigint, spans array<struct<kind: string, {span}>>, "
             f"found array<struct<pattern: string, instance: bigint, {span}, known: boolean, fixed: boolean>>")


def confident_patterns(found: DataFrame, rounds: int = 3, seeds: int = 5, confidence: float = 0.8) -> DataFrame:
    """Patterns whose instances are identifiers, scored on the graph of patterns and instances.

    ``found`` has pattern, instance, known. A pattern needs ``seeds`` distinct
    seed instances, and its instances' mean score must reach ``confidence``.
    """
    edges = found.groupBy("pattern", "instance").agg(F.max("known").alias("known")).checkpoint()
    enough = edges.filter("known").groupBy("pattern").agg(F.count(F.lit(1)).alias("seeds")).filter(F.col("seeds") >= seeds)
    edges = edges.join(enough.select("pattern"), "pattern", "left_semi").checkpoint()
    scores = edges.withColumn("score", F.col("known").cast("double"))
    for _ in range(rounds):
        patterns = scores.groupBy("pattern").agg((F.sum("score") / (F.count(F.lit(1)) + 1)).alias("belief"))
        # An instance is as credible as its patterns together: one minus the product of their doubts.
        doubts = edges.join(patterns, "pattern").groupBy("instance").agg(
            F.max("known").alias("known"), F.exp(F.sum(F.log(1 - F.col("belief")))).alias("doubt"))
        credible = doubts.select("instance", F.when(F.col("known"), 1.0).otherwise(1 - F.col("doubt")).alias("score"))
        scores = edges.select("pattern", "instance").join(credible, "instance").checkpoint()
    return (scores.groupBy("pattern").agg((F.sum("score") / (F.count(F.lit(1)) + 1)).alias("belief"))
            .filter(F.col("belief") >= confidence))


def join_by_text(rows: DataFrame, found: DataFrame) -> DataFrame:
    """What was found in the text of each row, by its hash and doc_id; texts may repeat an id or have none."""
    found = found.withColumnsRenamed({"doc_id": "found_id", "hash": "found_hash"})
    same = (F.col("hash") == F.col("found_hash")) & F.col("doc_id").eqNullSafe(F.col("found_id"))
    return rows.join(found, same, "left").drop("found_id", "found_hash")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, spans (kind, start, stop) and hash of every text; spans by kind in the order of KINDS, then "id", and by start."""
    checkpoint_root(docs.sparkSession)
    scanned = scan_texts(docs).checkpoint()
    found = scanned.select("doc_id", "hash", F.explode("found").alias("at")).select("doc_id", "hash", "at.*")
    patterns = confident_patterns(found.select("pattern", "instance", "known"))
    revealed = (found.filter(~F.col("fixed")).join(patterns, "pattern")
                .groupBy("doc_id", "hash").agg(F.sort_array(F.collect_set(
                    F.struct(F.lit(FOUND).alias("kind"), "start", "stop"))).alias("revealed")))
    none = F.array().cast("array<struct<kind: string, start: int, stop: int>>")
    return join_by_text(scanned, revealed).select("doc_id", F.concat("spans", F.coalesce("revealed", none)).alias("spans"), "hash")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The same rows and columns with each span's text replaced by its kind in brackets, and n_chars counted anew."""
    spans = find_personal_data(docs).filter(F.size("spans") > 0).dropDuplicates(["doc_id", "hash"])
    # Columns of any name stay apart from those of the spans while they are in a struct.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("bigint"), F.xxhash64(docs["text"].cast("string")).alias("hash"))
    joined = join_by_text(rows, spans)

    @F.pandas_udf("string")
    def masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, spans):
            if text is not None and found is not None and len(found):
                parts, done = [], 0
                for start, stop, kind in sorted((s["start"], s["stop"], s["kind"]) for s in found):
                    if start >= done:
                        parts += [text[done:start], f"[{kind.upper()}]"]
                    done = max(done, stop)
                text = "".join([*parts, text[done:]])
            out.append(text)
        return pd.Series(out, dtype=object)

    found, text = F.col("spans").isNotNull(), F.col("row")["text"]
    joined = joined.withColumn("masked", F.when(found, masked(text, "spans")).otherwise(text))
    new = {"text": F.col("masked")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(found, F.length("masked").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("row")["n_chars"])
    return joined.select(*(new.get(name, F.col("row")[name]).alias(name) for name in docs.columns))


def report_spans(found: DataFrame) -> DataFrame:
    """Per text: spans of each fixed format, their digest, and all spans as kind:start:end, comma-joined."""
    def joined(spans: str) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    fixed = F.filter("spans", lambda s: s["kind"] != FOUND)
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(fixed), 256).alias("base_sha256"), joined("spans").alias("spans"))
