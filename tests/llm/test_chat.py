"""Role repair against trying every repair; the conversations are made up."""

import itertools
import re

import numpy as np
from marketpulse.llm import chat


def cheapest(roles):
    best = chat.NEVER
    for picks in itertools.product(range(12), repeat=len(roles)):
        state, cost = 0, 0.0
        for role, pick in zip(roles, picks):
            ways = chat.MOVES[role][state]
            if pick >= len(ways):
                break
            cost, state = cost + ways[pick][1], ways[pick][0]
        else:
            best = min(best, cost + chat.ENDING[state])
    return best


def test_repair_is_cheapest():
    for n in (1, 2, 3):
        for roles in itertools.product(("system", "user", "assistant", None), repeat=n):
            moves = chat.repair(list(roles))
            assert sum(m[1] for m in moves) + chat.ENDING[moves[-1][0]] == cheapest(roles)
            through = chat.passage(list(roles))
            assert (through[0] + chat.ENDING).min() == cheapest(roles)


def test_rendered_conversations_are_legal(spark):
    rng = np.random.default_rng(10)
    roles = ["user", "assistant", "system", None, "tool"]
    rows = [(int(c), int(t), roles[rng.integers(5)], f"t{t}") for c in range(40) for t in range(rng.integers(1, 9))]
    rows += [(99, t, roles[t % 2], f"t{t}") for t in range(3000)]  # one long conversation over several parts
    rows += [(None, None, None, None), (5, 0, "user", "t0")]
    got = chat.repaired_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert len(got) == len(rows)
    whole = {}
    for r in sorted(got, key=lambda r: (r.part, r.place)):
        whole[r.conv_id] = whole.get(r.conv_id, "") + r.rendered
    for key, text in whole.items():
        order = "".join(re.findall(r"<\|(s|u|a)\w+\|>\n", text))
        assert re.fullmatch("s?(ua)+", order), (key, text)
        assert text.count("<|end|>\n") == len(order)
        assert len(re.findall(r"t\d+", text)) == sum(r[0] == key and r[3] is not None for r in rows)
    assert whole[99].count("<|") == 2 * 3000


def test_empty_table(spark):
    assert chat.repaired_turns(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
