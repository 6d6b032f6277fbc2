import hashlib

import numpy as np

from cellstream.llm.vector_codes import encode_vectors

ODD = [(9001, None, 1), (9002, [], 1), (9003, [None] + [0.5] * 15, 1), (9004, [float("nan")] * 16, 1),
       (9005, [float("inf")] * 16, None), (9006, [1.0, 2.0], 2)]
SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def rows_of(ids, vectors, labels):
    return [(int(i), [float(x) for x in v], label, "-") for i, v, label in zip(ids, vectors, labels)]


def test_codes_equal_plain_assignment(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 0.2, (400, 16)).astype(np.float32)
    vectors[50:90], vectors[0] = vectors[3], 0  # equal vectors tie; a zero vector counts
    vectors[7] *= 1000
    labels = [None if i % 7 == 0 else i % 3 for i in range(400)]
    ids = rng.permutation(400) - 50
    data = [*rows_of(ids, vectors, labels), *[(*row, "-") for row in ODD]]
    found = {r["vec_id"]: r for r in encode_vectors(spark.createDataFrame(data, SCHEMA).repartition(6), parts=8).collect()}

    whole = np.floor(vectors.astype(float) * 256).astype(int).reshape(400, 8, 2).transpose(1, 0, 2)
    books = whole[:, np.argsort(ids)[:64]].copy()
    away = lambda: ((whole[:, :, None] - books[:, None]) ** 2).sum(3)
    for _ in range(2):
        entry = away().argmin(2)
        for part in range(8):
            for k in set(entry[part]):
                books[part, k] = whole[part, entry[part] == k].sum(0) // (entry[part] == k).sum()
    entry, error = away().argmin(2), away().min(2).sum(0)
    of_label = {label: sum(int(e) for e, x in zip(error, labels) if x == label) for label in set(labels)}
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1))).encode()).hexdigest()
    assert len(found) == 400
    for i, row in enumerate(ids.tolist()):
        code = "".join(f"{k:02x}" for k in entry[:, i])
        assert tuple(found[row]) == (row, code, error[i], of_label[labels[i]], digest)


def test_codes_of_few_or_no_vectors(spark):
    few = spark.createDataFrame([(2, [1.0] * 16, 1, ""), (2, [1.0] * 16, 1, ""), (None, [0.0] * 16, 1, "")], SCHEMA)
    assert sorted((r["code"], r["error"]) for r in encode_vectors(few).collect()) == [("00" * 16, 0)] * 2 + [("01" * 16, 0)]
    assert encode_vectors(spark.createDataFrame([(*row, "-") for row in ODD[:5]], SCHEMA)).count() == 0
