"""Runs of words against a search through all periods. All texts are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from demopanel.llm import repetition


def brute_force(words, least_length, least_repeats):
    found = {}
    for period in range(1, len(words) // least_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least_length, least_repeats * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def odd_texts():
    made = random.Random(1)
    texts = [None, "", " \n", "one", "x " * 40, "a b " * 12, "a\tb\n" * 12, "a b " * 30, "na " * 3000 + "end", "é ü " * 20 + "\0"]
    for _ in range(600):
        words = [made.choice("abcde"[: made.choice([1, 2, 5])]) for _ in range(made.randrange(90))]
        at, period = made.randrange(90), made.randrange(1, 9)
        texts.append(" ".join(w if n < at + period or n >= len(words) else words[at + (n - at) % period] for n, w in enumerate(words)))
    return texts


@pytest.mark.parametrize("least_length,least_repeats", [(24, 3), (6, 2), (2, 2)])
def test_runs_match_a_search_through_all_periods(spark, least_length, least_repeats):
    table = spark.createDataFrame([(n, text) for n, text in enumerate(odd_texts())], "doc_id bigint, text string")
    found = table.select("text", repetition.periodic_runs(F.col("text"), least_length, least_repeats).alias("found")).collect()
    count = 0
    for row in found:
        words = re.findall("[^ \t-\r]+", row.text or "")
        runs = brute_force(words, least_length, least_repeats)
        assert [tuple(run) for run in row.found.runs] == runs
        dropped = {n for start, length, period in runs for n in range(start + period, start + length)}
        assert row.found.collapsed == " ".join(w for n, w in enumerate(words) if n not in dropped)
        count += len(runs)
    assert count > 20
    assert table.limit(0).select(repetition.periodic_runs(F.col("text"), least_length, least_repeats)).count() == 0


def test_blocks_of_any_size_give_the_same_runs(monkeypatch):
    documents = [(text or "").encode().split() for text in odd_texts()]
    whole = [runs.tolist() for runs in repetition._document_runs(documents, 6, 2)]
    monkeypatch.setattr(repetition, "WORDS_AT_ONCE", 100)
    monkeypatch.setattr(repetition, "SUFFIXES_AT_ONCE", 50)
    assert [runs.tolist() for runs in repetition._document_runs(documents, 6, 2)] == whole
