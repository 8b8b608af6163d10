"""The filter audit against a plain count in every order, on small and odd rows."""

import random
import re
from collections import defaultdict
from itertools import permutations

from demopanel.llm import jobs
from demopanel.llm.filter_audit import audit_filters, gallop, union_size

NUMBERS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def brute_force(documents):
    """documents: part, set of failed filters, good, toxic."""
    parts = defaultdict(list)
    for part, *rest in documents:
        parts[part].append(rest)
    found = {}
    for part, rows in parts.items():
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                total[name] += len(gone)
                found[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in r[0] for r in rows) - len(gone), sum(r[0] == {name} for r in rows),
                    sum(bool(r[1]) for r in gone), sum(bool(r[2]) for r in gone)]
        for (of, order, step), numbers in found.items():
            if of == part:
                numbers.append(total[order[step - 1]])
    return found


def by_key(result):
    return {(r.part, r.filter_order, r.step): [r[c] for c in NUMBERS] for r in result.collect()}


def test_union_sizes_of_sorted_lists():
    made = random.Random(3)
    for _ in range(300):
        lists = [sorted(made.sample(range(40), made.randrange(0, 30))) for _ in range(made.randrange(0, 5))]
        assert union_size(lists) == len(set().union(*lists))
        for ids in lists:
            start = made.randrange(len(ids) + 1)
            assert gallop(ids, 20, start) == max(start, sum(x < 20 for x in ids))


def test_every_order_matches_a_plain_count(spark):
    made = random.Random(8)
    rows = []
    for n in range(600):
        flags = [made.choice([True, False, False, None]) for _ in range(7)]
        # Numbers far apart, so that they fall into several ranges.
        rows.append((n * 977, made.choice(["x", "y", None]), *flags))
    rows.append((10**12, "one that fails nothing", *[None] * 7))
    columns = "number bigint, part string, A boolean, B boolean, C boolean, D boolean, E boolean, good boolean, toxic boolean"
    table = spark.createDataFrame(rows, columns)
    expected = brute_force((r[1], {f for f, failed in zip("ABCDE", r[2:]) if failed}, *r[7:]) for r in rows)
    assert by_key(audit_filters(table, "part", "ABCDE", ["good", "toxic"])) == expected
    assert audit_filters(table.limit(0), "part", "ABCDE", ["good", "toxic"]).count() == 0


def test_filters_read_whole_texts_of_all_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").collect()
    labels = {r.doc_id: r for r in spark.read.parquet(f"{odd_dir}/labels.parquet").collect()}
    first = {}
    for row in docs:
        first[row.text or ""] = min(row.doc_id, first.get(row.text or "", row.doc_id))
    documents = []
    for row in docs:
        text, label = row.text or "", labels.get(row.doc_id)
        words = re.findall("[^ \t-\r]+", text)
        failed = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": row.doc_id > first[text],
        }
        documents.append((row.source or "", {f for f in failed if failed[f]}, label and label.quality == 1, label and label.toxic == 1))
    assert by_key(jobs.filter_interactions(spark, odd_dir)) == brute_force(documents)
