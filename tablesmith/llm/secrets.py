"""Secrets in texts: one automaton finds keywords, anchored expressions look only where one stands, and checksums settle the rest."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import product
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm import tables

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
#: Texts are searched for keywords with A-Z in lower case and every digit as 0.
_FOLD = bytes(48 if 48 <= b < 58 else b + 32 if 65 <= b < 91 else b for b in range(256))


class Kind(NamedTuple):
    """A kind of secret: every match of ``pattern`` begins with a keyword, and ``accept`` says which matches count.

    No keyword of a kind lies inside another, so keywords are met in the order in which they begin.
    """

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern[bytes]
    accept: Callable[[re.Match[bytes]], bool]


def crc_fits(match: re.Match[bytes]) -> bool:
    """Whether the last six characters are the CRC-32 of the random part in base 62."""
    rest, digits = zlib.crc32(match[1]), ""
    while rest:
        rest, digit = divmod(rest, 62)
        digits = BASE62[digit] + digits
    return digits.rjust(6, "0") == match[2].decode()


def bech32_fits(match: re.Match[bytes]) -> bool:
    """Whether the checksum of a Bech32 string fits."""
    name, _, data = match[0].decode().lower().rpartition("1")
    state = 1
    for value in [*(ord(c) >> 5 for c in name), 0, *(ord(c) & 31 for c in name), *map(BECH32.index, data)]:
        top, state = state >> 25, (state & 0x1FFFFFF) << 5 ^ value
        for i, factor in enumerate((0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)):
            state ^= factor if top >> i & 1 else 0
    return state == 1


def base58_fits(match: re.Match[bytes]) -> bool:
    """Whether the last four of 82 bytes written in base 58 are the start of the others' double SHA-256."""
    number = 0
    for c in match[0].decode():
        number = number * 58 + BASE58.index(c)
    data = number.to_bytes(82, "big") if number < 1 << 656 else bytes(82)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


#: Assignments to a telling name, access key ids and long hexadecimal strings, told by their form alone.
BASE = [
    Kind(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I),
        lambda m: len(m[2]) >= 6,
    ),
    Kind("access", ("akia",), re.compile(rb"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    # all runs of five hexadecimal digits, so that the first keyword in a long run stands at its start
    Kind("hex", tuple(map("".join, product("0abcdef", repeat=5))), re.compile(rb"[0-9a-f]+"), lambda m: len(m[0]) >= 24),
]
#: Tokens and keys that carry a checksum of their own: code hosting, package registry, file encryption and wallet keys.
CHECKED = [
    Kind("code_host", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(rb"gh[pousr]_([0-9A-Za-z]{30})([0-9A-Za-z]{6})"), crc_fits),
    Kind("registry", ("npm_",), re.compile(rb"npm_([0-9A-Za-z]{30})([0-9A-Za-z]{6})"), crc_fits),
    Kind("file_key", ("age-secret-key-0",), re.compile(rb"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}"), bech32_fits),
    Kind("wallet", ("xprv",), re.compile(rb"xprv[1-9A-HJ-NP-Za-km-z]{107}"), base58_fits),
]
KINDS = BASE + CHECKED


def keyword_automaton(kinds: list[Kind]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for number, kind in enumerate(kinds):
        for word in kind.keywords:
            automaton.add_word(word, (number, len(word)))
    automaton.make_automaton()
    return automaton


def spans(text: bytes, kinds: list[Kind], automaton: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """Start, number of the kind and end of each secret in a UTF-8 text, sorted; places count code points.

    Within a kind the matches are those of a search from left to right without overlaps: a match that is not
    accepted still uses up its characters.
    """
    found, done = [], [0] * len(kinds)
    for last, (number, length) in automaton.iter(text.translate(_FOLD).decode("latin-1")):
        start = last - length + 1
        if start < done[number]:
            continue
        match = kinds[number].pattern.match(text, start)
        if match:
            done[number] = match.end()
            if kinds[number].accept(match):
                found.append((start, number, match.end()))
    place, at, points = {}, 0, 0
    for edge in sorted({x for start, _, end in found for x in (start, end)}):
        points += len(text[at:edge].decode())
        place[edge], at = points, edge
    return sorted((place[start], number, place[end]) for start, number, end in found)


def secrets(docs: DataFrame) -> DataFrame:
    """The secrets in each row of ``docs`` (``doc_id``, ``text``): ``doc_id`` and ``spans``, an array of ``kind``, ``start``, ``end``.

    Spans are sorted by start, then by kind in the order of :data:`KINDS`; places count code points, the end exclusive.
    Whole texts are searched, each on its own. A NULL or empty text has an empty array; repeated rows and NULL
    ids are kept as they come, other columns are left out, and an empty table gives no rows.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = keyword_automaton(KINDS)
        for batch in batches:
            found = [
                [{"kind": KINDS[n].name, "start": start, "end": end} for start, n, end in spans(text.as_py(), KINDS, automaton)]
                for text in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], names=["doc_id", "spans"])

    own = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return own.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans array<struct<kind:string,start:long,end:long>>")


def listed(found: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents: how many of each plain kind, a digest of these, and all spans."""
    found = secrets(tables.read(spark, folder, "documents"))
    names = [kind.name for kind in BASE]

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(name)).cast("long").alias(f"n_{name}") for name in names]
    plain = of(*names)
    return found.select("doc_id", *counts, F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
