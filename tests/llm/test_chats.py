"""Role repair on conversations made up for the tests."""

import itertools
import random

import pyarrow as pa
import pytest

from marketlens.llm.chats import _STATES, _moves, RepairCosts, format_chats, whole_groups

SCHEMA = "conv_id int, turn int, role string, text string"


def least_cost(roles):
    """Cheapest repair by trying every sequence of moves."""
    costs = {0: 0.0}
    best = float("inf")
    for path in itertools.product(*[_moves(r if r in _STATES[1:] else None, RepairCosts()) for r in roles]):
        if path[0][1] == 0 and all(a[2] == b[1] for a, b in zip(path, path[1:])):
            best = min(best, sum(m[0] for m in path))
    return best + costs[0]


@pytest.mark.parametrize("segments", [1, 9])
def test_cheapest_legal_sequence(spark, segments):
    rng = random.Random(7)
    chats = {i: [rng.choice(["system", "user", "assistant", "bot", None]) for _ in range(rng.randrange(1, 4))] for i in range(25)}
    chats[99] = ["user", "user", "assistant"] * 40
    rows = [(c, t, r, None if t == 1 else f"{t} <|end|>") for c, roles in chats.items() for t, r in enumerate(roles)]
    rng.shuffle(rows)
    found = {}
    for r in sorted(format_chats(spark.createDataFrame(rows, SCHEMA), segments=segments).collect(), key=lambda r: r.position):
        found.setdefault(r.conv_id, []).append(r)
    assert {c: len(x) for c, x in found.items()} == {c: len(x) for c, x in chats.items()}
    for c, roles in chats.items():
        text = "".join(r.rendered for r in found[c])
        said = [m.split("|>")[0][2:] for m in text.split("<|end|>\n")]
        after_system = said[said[0] == "system" :]
        assert after_system == [("user", "assistant")[i % 2] for i in range(len(after_system))]
        assert sum(r.cost for r in found[c]) == (40 if c == 99 else least_cost(roles))


def test_odd_rows(spark):
    rows = [(None, 0, "user", "a"), (None, None, "user", "b"), (1, 0, "user", "same"), (1, 0, "user", "same")]
    found = format_chats(spark.createDataFrame(rows, SCHEMA), segments=3).collect()
    assert len(found) == 4 and sum(r.merged for r in found) == 2
    assert format_chats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_batches_end_where_groups_do():
    rng = random.Random(2)
    keys = sorted(rng.randrange(30) for _ in range(200))
    table = pa.table({"k": keys, "i": range(200)})
    for size in (1, 3, 50, 500):
        parts = [b.to_pydict() for b in whole_groups(iter([pa.record_batch({"k": pa.array([], pa.int64()), "i": pa.array([], pa.int64())}), *table.to_batches(size)]), ("k",))]
        assert [i for p in parts for i in p["i"]] == list(range(200))
        assert len({k for p in parts for k in set(p["k"])}) == sum(len(set(p["k"])) for p in parts)
