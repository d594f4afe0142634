"""Recognise licence texts by a digest of their canonical form.

The canonical form has lower-case words without punctuation, without copyright
lines, without heading lines and with one spelling for words that licences write in several ways, so
that copies which differ in layout, holder or year get the same digest. The
digests of whole documents, and of their lines (short notices stand on a line of
their own), are joined to the digests of known texts.

Null and blank texts have no canonical words and match nothing. Repeated
documents are each reported; when known texts share a digest, the smallest
name is given.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saferow.llm.columns import saved
from saferow.llm.wordarrays import pieces
from saferow.operators.keys import lookup_join

# Spellings that licence texts use for the same word.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "sub-license": "sublicense", "non-commercial": "noncommercial", "merchantibility": "merchantability",
    "acknowledgement": "acknowledgment", "favour": "favor", "organisation": "organization",
    "recognise": "recognize", "whilst": "while", "wilful": "willful", "https": "http", "v2.0": "2.0", "v3": "3",
}
COPYRIGHT_LINE = re.compile(
    r"\s*(portions\s+)?(copyright\s*(\(c\)|©|\d{4}|<|\[|\{)|\(c\)\s*\d{4}|©|all rights reserved\W*$)", re.IGNORECASE
)
# A line that only names a licence, its version or its home.
NAMES = (
    r"(mit|isc|apache|mozilla public|(gnu )?(lesser |library |affero )?general public|"
    r"((new|revised|modified|simplified) )?(bsd|([23]|two|three)[- ]clause bsd|bsd[- ]([23]|two|three)[- ]clause))"
)
HEADING_LINE = re.compile(
    rf"\W*((the )?{NAMES}( licen[cs]e)?(,? v(ersion )?\d[\d.]*)?( \([\w .-]+\))?"
    r"|version \d[\d.]*, (\d+ )?[a-z]+ \d{4}|https?://www\.apache\.org/licenses/\S*|creative commons legal code|cc0 1\.0 universal)\W*$",
    re.IGNORECASE,
)
MARKS = re.compile(r"[^\w.-]+|(?<!\w)[.-]+|[.-]+(?!\w)")

# Short notices, as they stand on a line of their own, and whole texts.
KNOWN_TEXTS = {
    "MIT notice": "Released under the MIT License.",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0 notice": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0 notice": "Licensed under CC BY-SA 4.0.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
}
BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_THIRD = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
KNOWN_TEXTS |= {"BSD-2-Clause": BSD_START + BSD_END, "BSD-3-Clause": BSD_START + BSD_THIRD + BSD_END}
# Long texts are files of their own.
KNOWN_TEXTS |= {
    x.name.removesuffix(".txt"): x.read_text("utf-8") for x in files("saferow.llm").joinpath("licence_texts").iterdir() if x.name.endswith(".txt")
}
TERMS_END = re.compile(r"^\s*END OF TERMS AND CONDITIONS\s*$", re.MULTILINE)


def variants(text: str) -> list[str]:
    """A licence text as it is often copied: whole, without the advice after its terms, or with plain bullets."""
    end = TERMS_END.search(text)
    found = [text, text[: end.end()], text[: end.start()]] if end else [text]
    return found + [re.sub(r"(?m)^\d\. ", "* ", text)] * text.startswith(BSD_START)


def canonical(text: str | None) -> str:
    """The words that identify a licence text, joined by one space."""
    kept = " ".join(x for x in (text or "").split("\n") if not COPYRIGHT_LINE.match(x) and not HEADING_LINE.match(x))
    return " ".join(SPELLINGS.get(w, w) for w in MARKS.sub(" ", kept.lower()).split())


def digest(canonical_text: str) -> bytes:
    return hashlib.sha256(canonical_text.encode()).digest()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, line, digest) of each text as a whole (line 0) and, where it has several lines, of each of them."""
    for piece in pieces(batches, "text"):
        owner, number, found = [], [], []
        for k, text in enumerate(piece.column(1).to_pylist()):
            lines = [(n, canonical(x)) for n, x in enumerate((text or "").split("\n"), 1)]
            lines = [(n, x) for n, x in lines if x]
            units = [(0, " ".join(x for _, x in lines))] + lines if len(lines) > 1 else [(0, x) for _, x in lines]
            owner += [k] * len(units)
            number += [n for n, _ in units]
            found += [digest(x) for _, x in units]
        keys = piece.column(0).take(pa.array(owner, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [keys, pa.array(number, pa.int32()), pa.array(found, pa.binary())], names=["key", "line", "digest"]
        )


def digests(table: DataFrame, key: str, text: str) -> DataFrame:
    """The canonical digests of a table's texts and of their lines."""
    columns = table.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = columns.schema["key"].dataType.simpleString()
    return columns.mapInArrow(_digests, f"key {kind}, line int, digest binary")


def licences(
    docs: DataFrame, known: DataFrame, doc_id: str = "doc_id", text: str = "text", name: str = "name",
    known_text: str = "text",
) -> DataFrame:
    """(doc_id, line, licence) for each known text that a document (line 0) or one of its lines is."""
    named = digests(known, name, known_text).where("line = 0").groupBy("digest").agg(F.min("key").alias("licence"))
    found = lookup_join(digests(docs, doc_id, text), saved(named), ["digest"], "inner")
    return found.select(F.col("key").alias("doc_id"), "line", "licence")


def known_licences(spark: SparkSession) -> DataFrame:
    """(name, text) of the texts this module knows."""
    rows = [(name, x) for name, text in sorted(KNOWN_TEXTS.items()) for x in variants(text)]
    return spark.createDataFrame(rows, "name string, text string")
