"""Licence detection with ordered signature rules.

A cheap search for a few letter groups picks the documents worth a look. For
those, a keyword automaton picks the rules to try. Where detections overlap,
priority decides, and a detection inside a stronger one is suppressed.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from countflow.llm import license_rules
from countflow.llm.tables import read_table
from countflow.llm.words import lower_ascii, text_slices, word_spans
from countflow.session import ship_code

#: Whatever a rule matches holds one of these inside a single word.
HINTS = (b"licen", b"domain", b"reserved", b"confidential", b"unauthorized", b"granted", b"redistribut", b"endorse",
         b"advertising", b"warrant", b"waived", b"creative", b"apache", b"under")

#: Bytes that separate words: ASCII that is neither a digit nor a letter.
SEPARATOR = np.zeros(256, bool)
SEPARATOR[:128] = True
SEPARATOR[48:58] = SEPARATOR[65:91] = SEPARATOR[97:123] = False
_GAP = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")

SCHEMA = (
    "id long, n_words long, phrases array<struct<label:string,first_word:long>>, "
    "detections array<struct<label:string,first_word:long,last_word:long,priority:int,confidence:double>>"
)
_PHRASE = pa.struct([("label", pa.string()), ("first_word", pa.int64())])
_DETECTION = pa.struct([
    ("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("priority", pa.int32()), ("confidence", pa.float64()),
])


def suppress_contained(found: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Drop detections that lie inside another of higher priority, or of the same one and longer.

    A detection is (start, end, priority, rule). Of equal spans with equal
    priority the first rule stays. What remains is ordered by start.
    """
    kept: list[tuple[int, int, int, int]] = []
    # The kept spans that lie in no other one: both their starts and their ends ascend.
    starts: list[int] = []
    ends: list[int] = []
    for one in sorted(found, key=lambda f: (-f[2], f[0] - f[1], f[0], f[3])):
        after = bisect_right(starts, one[0])
        if after and ends[after - 1] >= one[1]:
            continue
        kept.append(one)
        first = after - 1 if after and starts[after - 1] == one[0] else after
        covered = bisect_right(ends, one[1], first)
        starts[first:covered], ends[first:covered] = [one[0]], [one[1]]
    return sorted(kept)


class Scanner:
    """The compiled rules of one task."""

    def __init__(self, phrases: dict[str, str]):
        self.rules = license_rules.rules()
        self.phrases = [(label, re.compile(rb"(?<![^ ])" + phrase.encode() + rb"(?![^ ])")) for phrase, label in phrases.items()]
        by_keyword: dict[str, list[int]] = {}
        for number, rule in enumerate(self.rules):
            by_keyword.setdefault(rule.keyword, []).append(number)
        self.keywords = ahocorasick.Automaton()
        for keyword, numbers in by_keyword.items():
            self.keywords.add_word(keyword, numbers)
        self.keywords.make_automaton()

    def scan(self, text: bytes) -> tuple[list, list]:
        """The phrases and detections of a text in lower case, with word numbers."""
        words = _GAP.sub(b" ", text).strip(b" ")
        gaps = [gap.start() for gap in re.finditer(b" ", words)]
        at = lambda byte: bisect_right(gaps, byte)
        phrases = [(label, at(m.start())) for label, pattern in self.phrases for m in pattern.finditer(words)]
        tried = {number for _, numbers in self.keywords.iter(words.decode("latin-1")) for number in numbers}
        found = [(m.start(), m.end(), self.rules[n].priority, n) for n in sorted(tried) for m in self.rules[n].pattern.finditer(words)]
        detections = [
            (self.rules[n].label, at(start), at(end - 1), priority, self.rules[n].confidence)
            for start, end, priority, n in suppress_contained(found)
        ]
        return phrases, detections


def rows_with_hints(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Numbers of the rows whose bytes hold any of the hints."""
    text, places = data.tobytes(), []
    for hint in HINTS:
        place = text.find(hint)
        while place >= 0:
            row = int(np.searchsorted(offsets, place, "right")) - 1
            places.append(row)
            place = text.find(hint, int(offsets[row + 1]))  # one hit in a row is enough
    return np.unique(np.array(places, dtype=np.int64))


def scan_licenses(docs: DataFrame, phrases: dict[str, str], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Detect licence notices in every text.

    ``phrases`` maps phrases (words in lower case, one space apart; each must
    contain one of ``HINTS``) to labels. All their places are reported, suppressed
    or not. Returns one row per row of ``docs``, in columns of its own:

    - id, n_words;
    - phrases: label and number of the first word, counted from 0;
    - detections: label, first and last word, priority and confidence.

    A null text counts as empty, and has no words and no detections. Rows are
    handled one by one, so repeated ids give repeated rows.
    """
    ship_code()

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases)
        for batch in batches:
            for part in text_slices(batch.column(1)):
                data = lower_ascii(part.data)
                _, _, first = word_spans(part, SEPARATOR)
                spoken, detected = [[] for _ in range(part.rows)], [[] for _ in range(part.rows)]
                for row in rows_with_hints(data, part.offsets).tolist():
                    spoken[row], detected[row] = scanner.scan(data[part.offsets[row] : part.offsets[row + 1]].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.first_row, part.rows), pa.array(np.diff(first)),
                        pa.array([[dict(zip(("label", "first_word"), p)) for p in row] for row in spoken], pa.list_(_PHRASE)),
                        pa.array([[dict(zip(_DETECTION.names, d)) for d in row] for row in detected], pa.list_(_DETECTION)),
                    ],
                    names=["id", "n_words", "phrases", "detections"],
                )

    return docs.select(docs[id_column].cast("long"), docs[text_column].cast("string")).mapInArrow(scan, SCHEMA)


#: The notices that are counted wherever they stand.
COMMON_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of every document.

    Columns: doc_id, n_words, n_base, first_word, last_word (places of the common
    phrases), base_labels, labels (with those of the rules), score (confidence of
    the best detection), detections (label:first word-last word).
    """
    found = scan_licenses(read_table(spark, folder, "documents"), COMMON_PHRASES)
    return found.selectExpr(
        "id AS doc_id", "n_words", "cast(size(phrases) AS long) AS n_base",
        "array_min(phrases.first_word) AS first_word", "array_max(phrases.first_word) AS last_word",
        "array_join(array_sort(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(array_sort(array_union(phrases.label, detections.label)), ',') AS labels",
        "coalesce(array_max(detections.confidence), 0D) AS score",
        "array_join(transform(detections, d -> concat(d.label, ':', d.first_word, '-', d.last_word)), ',') AS detections",
    )
