"""Vector links, clusters and filter overlaps against brute force, with made-up rows."""

import hashlib
import random
import re
from itertools import permutations

import numpy as np
import pytest

import tessera.llm.near_vectors as near_vectors
from tessera.llm.clustering import cluster
from tessera.llm.filter_audit import Trie, audit_filters, prefix_borders
from tessera.llm.near_vectors import link_vectors

NAN, INF = float("nan"), float("inf")


def made_up_vectors(size: int = 64) -> list[tuple]:
    """(vec_id, embedding, label) with clumps of near copies, exact copies and odd rows."""
    draw = np.random.default_rng(8)
    rows = []
    for label in (0, 1):
        centres = draw.standard_normal((30, size))
        for centre in centres:
            rows += [(centre + draw.standard_normal(size) * noise, label) for noise in draw.choice([0.0, 0.05, 0.1, 0.14, 0.2], 6)]
    rows += [(rows[0][0] * 2, 0), (rows[0][0], 1), (rows[0][0], None), (np.zeros(size), 0), (draw.standard_normal(3), 0)]
    made = [(int(i) * 2, [float(x) for x in vector], label) for i, (vector, label) in zip(draw.permutation(len(rows)), rows)]
    odd = [None, [], [NAN] + [1.0] * (size - 1), [INF] * size, [None] + [1.0] * (size - 1), [1e300] * size, [1e300] * size]
    return made + [(1001 + i, vector, 0) for i, vector in enumerate(odd)] + [made[3]]


def frame(spark, rows):
    # Extra columns named like the operators' own must do no harm.
    return spark.createDataFrame([(*row, 5, "x") for row in rows],
                                 "vec_id bigint, embedding array<double>, label int, node int, cluster string").repartition(3)


def links_by_brute_force(rows: list[tuple]) -> list[tuple]:
    def unit(vector, label):
        if not vector or label is None or None in vector or not np.isfinite(vector).all() or not any(vector):
            return None
        vector = np.array(vector) / np.abs(vector).max()
        return vector / np.linalg.norm(vector)
    units = [unit(vector, label) for _, vector, label in rows]
    linked = [[j for j, b in enumerate(units) if j != i and a is not None and b is not None and len(a) == len(b)
               and rows[i][2] == rows[j][2] and a @ b >= 0.98] for i, a in enumerate(units)]
    least = [row[0] for row in rows]
    for _ in rows:
        least = [min([least[i]] + [least[j] for j in linked[i]]) for i in range(len(rows))]
    return sorted((row[0], len(linked[i]), least[i], row[0] == least[i]) for i, row in enumerate(rows))


@pytest.mark.parametrize("cell_rows", [4096, 16])
def test_vector_links_equal_all_pairs(spark, monkeypatch, cell_rows):
    # Small cells make the join use both finer cells and tiles.
    monkeypatch.setattr(near_vectors, "CELL_ROWS", cell_rows)
    rows = made_up_vectors()
    expected = links_by_brute_force(rows)
    assert max(links for _, links, *_ in expected) >= 5
    assert sorted(map(tuple, link_vectors(frame(spark, rows)).collect())) == expected


def test_vector_links_of_few_rows(spark):
    rows = [(1, [1.0], 0), (2, [3.0], 0), (3, [-1.0], 0), (None, [1.0], 0)]
    got = {tuple(row) for row in link_vectors(frame(spark, rows)).collect()}
    assert got == {(1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True), (None, 2, 1, False)}
    assert link_vectors(frame(spark, rows).limit(0)).count() == 0


def clusters_by_brute_force(rows: list[tuple], size: int) -> list[tuple]:
    kept = [(i, [int(np.floor(1024 * x)) for x in vector]) for i, vector, _ in rows
            if vector and len(vector) == size and None not in vector and np.isfinite(vector).all() and max(map(abs, vector)) < 2**17]
    order = sorted(kept, key=lambda row: (hashlib.sha256(f"3:{row[0]}".encode()).hexdigest(), row[1]))
    centroids = [vector for _, vector in order[:8]]

    def assign():
        return [min((sum((x - y) ** 2 for x, y in zip(vector, centroid)), number) for number, centroid in enumerate(centroids)) for _, vector in kept]
    for _ in range(10):
        best = assign()
        for number in range(len(centroids)):
            members = [vector for (_, vector), (_, at) in zip(kept, best) if at == number]
            if members:
                centroids[number] = [sum(column) // len(members) for column in zip(*members)]
    best = assign()
    total = {number: sum(d for d, at in best if at == number) for number in range(len(centroids))}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, at, d, total[at], sum(total.values()), digests[at]) for (i, _), (d, at) in zip(kept, best))


def test_clusters_equal_plain_integer_means(spark):
    rows = made_up_vectors()
    assert sorted(map(tuple, cluster(frame(spark, rows)).collect())) == clusters_by_brute_force(rows, 64)
    few = [(i, [float(i % 3), -0.5], 0) for i in range(6)]
    assert sorted(map(tuple, cluster(frame(spark, few), size=2).collect())) == clusters_by_brute_force(few, 2)
    assert cluster(frame(spark, few)).count() == 0


def made_up_documents() -> list[tuple]:
    """(doc_id, text, source) where every mix of the five failures occurs, and odd rows."""
    draw = random.Random(6)
    words = [f"w{i}" for i in range(900)]
    texts = []
    for _ in range(60):
        text = " ".join(draw.sample(words, 210) if draw.random() < 0.5 else draw.choices(words[:40], k=draw.choice([50, 250])))
        texts.append(text + draw.choice(["", "", " #1"]) + draw.choice(["", "", " ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 3]))
    texts += draw.sample(texts, 25) + ["", "", None, "é" * 30, "é" * 31, "x" * 300_000, "x" * 299_999 + "y", "x" * 300_000]
    return [(i * 7 % 101, text, draw.choice(["a", "b", None, ""])) for i, text in enumerate(texts)] + [(None, "", "a"), (500, "only here", "c")]


def audit_by_brute_force(documents: list[tuple], labels: dict) -> dict:
    least, failing = {}, []
    for number, text, _ in documents:
        if number is not None:
            least[text or ""] = min(number, least.get(text or "", number))
    for number, text, source in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": number is not None and least[text] < number}
        failing.append((source or "", {x for x in fails if fails[x]}, *labels.get(number, (0, 0))))
    result = {}
    for part in {row[0] for row in failing}:
        rows = [row[1:] for row in failing if row[0] == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                removed = [row for row in left if name in row[0]]
                left = [row for row in left if name not in row[0]]
                shapley[name] += len(removed)
                result[part, "".join(order), step] = [
                    len(left), len(removed), sum(name in row[0] for row in rows) - len(removed), sum(row[0] == {name} for row in rows),
                    sum(row[1] for row in removed), sum(row[2] for row in removed)]
        for key in result:
            if key[0] == part:
                result[key].append(shapley[key[1][key[2] - 1]])
    return result


def test_filter_overlaps_equal_every_order_applied(spark):
    documents = made_up_documents()
    labels = {number: (number % 2, int(number % 3 == 0)) for number, *_ in documents if number is not None and number % 5}
    table = spark.createDataFrame([(*row, "x", 1) for row in documents], "doc_id bigint, text string, source string, part string, mask int")
    marks = spark.createDataFrame([(i, *x, 1) for i, x in labels.items()] + [(None, 1, 1, 1)], "doc_id bigint, quality int, toxic int, id int")
    got = {tuple(row[:3]): list(row[3:]) for row in audit_filters(table.repartition(3), marks).collect()}
    assert got == audit_by_brute_force(documents, labels)
    assert audit_filters(table.limit(0), marks).count() == 0
    assert audit_filters(table, marks.limit(0)).where("good_lost + toxic_lost > 0").count() == 0


def test_trie_keeps_the_least_number_of_each_text():
    draw = random.Random(1)
    texts = ["".join(draw.choices("ab", k=draw.randrange(7))).encode() for _ in range(500)]
    trie, least = Trie(), {}
    ends = [trie.insert(text, number) for number, text in sorted(enumerate(texts), key=lambda _: draw.random())]
    for number, text in enumerate(texts):
        least.setdefault(text, number)
    assert sorted({id(end): end.least for end in ends}.values()) == sorted(least.values())


def test_borders_are_short_and_split_common_beginnings():
    texts = [b"shared beginning %03d" % i for i in range(100)] + [b"a", b"b"]
    borders = prefix_borders(texts, 10)
    assert len(borders) == 9 and borders == sorted(borders) and max(map(len, borders)) <= 20
    assert prefix_borders([], 10) == prefix_borders([b"same"] * 50, 10) == []
