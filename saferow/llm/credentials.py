"""Find passwords, tokens and keys in texts by one automaton for all rules.

A rule is a lead followed by a run of characters of a minimum length. All rules
are compiled into one automaton that reads every byte once; texts in which a
rule can match are then read again by that rule's own expression, which gives
the leftmost matches without overlap and drops those whose run is too short.

Null and blank texts have no findings. Positions count code points.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saferow.llm.automaton import Automaton, compile_rules
from saferow.llm.wordarrays import pieces


@dataclass(frozen=True)
class Rule:
    """`lead`, then at least `least` characters of the class `run`; `sight` of them make the automaton report the text.

    A finding also covers `rest` where that follows; only the rule's own expression reads it, so it may span lines.
    """

    kind: str
    lead: str
    run: str
    least: int
    ignore_case: bool = False
    sight: int | None = None
    rest: str = ""

    def expression(self) -> re.Pattern[str]:
        return re.compile(f"{self.lead}({self.run}+)(?:{self.rest})?", re.ASCII | re.IGNORECASE * self.ignore_case)


# The lines of a key up to its last one; five hyphens stand only there.
KEY_BODY = r"[^-]*+(?:-{1,4}+[^-]++)*+-----END\x20[A-Z\x20]*PRIVATE\x20KEY-----"
RULES = (
    Rule("assign", r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?", "[A-Za-z0-9+/_.=-]", 6, True),
    Rule("access", "AKIA", "[A-Z0-9]", 16, sight=1),
    Rule("hex", "", "[0-9a-f]", 24),
    Rule("private_key", r"-----BEGIN\x20[A-Z\x20]*PRIVATE\x20KEY", "-", 5, sight=1, rest=KEY_BODY),
    Rule("github", "gh[opsu]_", "[A-Za-z0-9]", 36, sight=1),
    Rule("slack", "xox[abprs]-", "[A-Za-z0-9-]", 10, sight=1),
)


def automaton(rules: Sequence[Rule]) -> Automaton:
    compiled = compile_rules([(f"{r.lead}{r.run}{{{r.sight or r.least},}}", r.ignore_case) for r in rules])
    if compiled.step[:, compiled.column[ord("\n")]].any():
        raise ValueError("rules may not read line feeds, which separate the texts of a batch")
    return compiled


def spans(text: str, rules: Sequence[Rule]) -> list[tuple[int, int, str]]:
    """(start, end, kind) of what the rules find, by start and then in the order of the rules."""
    found = [
        (m.start(), k, m.end(), rule.kind)
        for k, rule in enumerate(rules)
        for m in rule.expression().finditer(text)
        if m.end(1) - m.start(1) >= rule.least
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def find_secrets(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """(doc_id, spans) for every document, spans being an array of (start, end, kind)."""
    columns = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    compiled = automaton(rules)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            raw = [x.encode() if x else b"" for x in piece.column(1).to_pylist()]
            at, bits = compiled.scan(np.frombuffer(b"\n".join(raw) + b"\n", dtype=np.uint8))
            owner = np.searchsorted(np.cumsum([len(x) + 1 for x in raw]), at, "right")
            touched = np.zeros(len(raw), dtype=np.int64)
            np.bitwise_or.at(touched, owner, bits)
            found = [
                spans(raw[d].decode(), [r for k, r in enumerate(rules) if hit >> k & 1]) if hit else []
                for d, hit in enumerate(touched.tolist())
            ]
            listed = [[dict(zip(("start", "end", "kind"), s)) for s in x] for x in found]
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(listed, pa.list_(span))], names=["doc_id", "spans"])

    kind = columns.schema["doc_id"].dataType.simpleString()
    return columns.mapInArrow(scan, f"doc_id {kind}, spans array<struct<start: int, end: int, kind: string>>")
