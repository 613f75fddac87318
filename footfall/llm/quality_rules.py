"""Quality rules as a short-circuit cascade.

A document that fails one rule is dropped and needs no other.  What a rule
costs and how much it rejects depend on the corpus, so both are measured on a
sample first.  The cascade then starts with the rule that rejects most per
second, continues with the best one on what that leaves, and so on.  The order
changes only the work, never the verdict.
"""

from __future__ import annotations

import time
import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.store import documents

SAMPLE_DOCUMENTS = 1500
SYMBOLS = b"#*$%&|<>"


class Facts:
    """Counts of one text, each made when a rule first asks for it.

    Words are runs of characters other than ASCII white space.
    """

    def __init__(self, text: str | None):
        self.text = text or ""
        self.data = self.text.encode()
        self.words = self.data.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Characters inside words."""
        return len(self.text) - (len(self.data) - len(self.data.translate(None, b" \t\n\v\f\r")))

    @cached_property
    def n_symbols(self) -> int:
        """Characters such as # or | that prose rarely holds."""
        return len(self.data) - len(self.data.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.data.split(b"\n") if line and not line.isspace()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside any run of three words that occurs more than once."""
        runs = list(zip(self.words, self.words[1:], self.words[2:]))
        counts = Counter(runs)
        if len(counts) == len(runs):
            return 0
        covered, total = 0, 0  # covered: the first word not yet counted
        for at, run in enumerate(runs):
            if counts[run] > 1:
                total += at + 3 - max(at, covered)
                covered = at + 3
        return total


class Rule(NamedTuple):
    """A named test that is true for a text to be dropped."""

    name: str
    rejects: Callable[[Facts], bool]


# Limits lie well outside what ordinary prose in any of the corpus languages shows.
RULES = (
    Rule("symbols", lambda f: 10 * f.n_symbols > f.n_words),
    Rule("repeated_lines", lambda f: 2 * f.n_dup_lines > len(f.lines)),
    Rule("word_length", lambda f: not 2 * f.n_words <= f.word_chars <= 15 * f.n_words),
    Rule("exclamation", lambda f: 10 * f.data.count(b"!") > 3 * f.n_words),
    Rule("capitals", lambda f: 2 * sum(map(str.isupper, f.text.split())) > f.n_words),
    Rule("compresses", lambda f: 8 * len(zlib.compress(f.data, 1)) < len(f.data)),
)

ASSESSED_DDL = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
                " n_repeat_words long, base_failed boolean, kept boolean, rejected_by string")


def base_failed(facts: Facts) -> bool:
    """Too short, or mostly repetition: no further rule is asked."""
    return facts.n_words < 50 or 100 * facts.n_repeat_words > 50 * facts.n_words


def best_order(costs: Sequence[Sequence[float]], rejected: Sequence[Sequence[bool]]) -> list[int]:
    """Rule numbers by rejections per cost, each judged on what the earlier ones leave.

    ``costs`` and ``rejected`` hold one row per sampled document.
    """
    rest, left = list(range(len(costs))), set(range(len(costs[0]) if costs else 0))
    order = []
    while left:
        def gain(rule: int) -> tuple[float, int]:
            spent = sum(costs[i][rule] for i in rest)
            return sum(rejected[i][rule] for i in rest) / (spent or 1.0), -rule

        best = max(left, key=gain)
        order.append(best)
        left.discard(best)
        rest = [i for i in rest if not rejected[i][best]]
    return order


def plan_cascade(docs: DataFrame, rules: Sequence[Rule] = RULES, sample: int = SAMPLE_DOCUMENTS) -> list[Rule]:
    """The rules in the order that a sample of about ``sample`` documents suggests."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs, rejected = [], []
            for text in batch.column(0):
                facts = Facts(text.as_py())
                if base_failed(facts):
                    continue
                spent, hits = [], []
                for rule in rules:
                    began = time.perf_counter()
                    hits.append(bool(rule.rejects(facts)))
                    spent.append(time.perf_counter() - began)
                costs.append(spent)
                rejected.append(hits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(costs, pa.list_(pa.float64())), pa.array(rejected, pa.list_(pa.bool_()))],
                names=["costs", "rejected"])

    total = docs.count()
    part = docs.select(F.col("text").cast("string")).sample(min(1.0, sample / max(1, total)), seed=7)
    rows = part.mapInArrow(measure, "costs array<double>, rejected array<boolean>").collect()
    if not rows:
        return list(rules)
    return [rules[i] for i in best_order([r.costs for r in rows], [r.rejected for r in rows])]


def assess(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Counts and verdict of every document, one row each.

    ``kept`` is false for a document that fails the base test or any rule;
    ``rejected_by`` names the first that it failed.  A null text has no words
    and fails the base test.  Repeated rows are judged alike; other columns of
    ``docs`` are ignored.
    """
    cascade = plan_cascade(docs, rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                facts = Facts(text.as_py())
                failed = base_failed(facts)
                reason = "base" if failed else next((rule.name for rule in cascade if rule.rejects(facts)), None)
                rows.append((facts.n_words, facts.word_chars, facts.n_symbols, facts.n_dup_lines,
                             facts.n_repeat_words, failed, reason is None, reason))
            kinds = [pa.int64()] * 5 + [pa.bool_(), pa.bool_(), pa.string()]
            columns = list(zip(*rows)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(column, type=kind) for column, kind in zip(columns, kinds))],
                names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       "base_failed", "kept", "rejected_by"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(judge, ASSESSED_DDL)


def without_junk(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``docs``, all columns, that pass the base test and every rule."""
    cascade, at = plan_cascade(docs, rules), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            facts = (Facts(text.as_py()) for text in batch.column(at))
            good = [not base_failed(f) and not any(rule.rejects(f) for rule in cascade) for f in facts]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of every document of the corpus."""
    return assess(documents(spark, sf_dir))
