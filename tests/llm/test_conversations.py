"""Conversation repair against a plain version with tuples, on made-up chats."""

import hashlib
import random

from contractflow.llm import conversations as C

SPACES = " \t\n\x0b\x0c\r"


def plain_faults(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.rstrip(SPACES)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        faults.append(fault)
        seen.add((role, text))
    return faults


def plain_repair(rows, costs=C.Costs()):
    """Least ``(cost, edit letters, repaired turns)``, from the last turn back, with tuples instead of numbers."""
    may_follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    others = (("u", "user"), ("a", "assistant"))
    best = {"": (0, "", ()), "a": (0, "", ())}
    for (_, role, text), fault in [((0, "", ""), "end"), *reversed(list(zip(rows, plain_faults(rows))))]:
        ways = {last: [] for last in may_follow}
        for last in may_follow:
            if fault == "end":
                ways[last] += [best[last]] if last in best else []
                continue
            ways[last].append((costs.delete, "D", (), last))
            if fault not in ("blank", "duplicate"):
                cut = costs.cut_off * (fault == "truncated")
                turns = [(cut, "K", role[:1], role)] + [(cut + costs.change_role, "R", i, r) for i, r in others]
                ways[last] += [(c, e, ((r, text),), i) for c, e, i, r in turns if i and i in may_follow[last]]
            ways[last] = [(w[0] + best[w[3]][0], w[1] + best[w[3]][1], w[2] + best[w[3]][2]) for w in ways[last]]
        for _ in range(2):  # two insertions reach every role
            for last in may_follow:
                for i, r in others:
                    if i in may_follow[last] and ways[i]:
                        cost, audit, turns = min(ways[i])
                        ways[last].append((cost + costs.insert, "I" + audit, ((r, ""), *turns)))
        best = {last: min(found) for last, found in ways.items()}
    return best[""]


def made_up_chats():
    rng = random.Random(8)
    roles = ["user", "assistant"] * 6 + ["system", "tool", None, ""]
    texts = ["Yes.", "No", "Why?", " ", "", None, "Well…\t", "Go! \n", "a ", "Stop.\x0b"]
    return [
        (c, rng.choice([None, *range(n + 2)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.4 else f"Line {k}.")
        for c in range(150) for n in [rng.randrange(1, 9)] for k in range(n)
    ]


def test_repairs_equal_plain_version(spark):
    chats = made_up_chats()
    turns = spark.createDataFrame([(*row, "x") for row in chats], "conv_id long, turn long, role string, text string, fault string")
    for costs in (C.Costs(), C.Costs(change_role=4, delete=9, insert=2, cut_off=1)):
        report = {r.conv_id: r for r in C.repair_report(turns.repartition(5), costs).collect()}
        assert len(report) == 150
        for conv_id, got in report.items():
            rows = [(t, " " if r is None else r, " " if x is None else x) for c, t, r, x in chats if c == conv_id]
            rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
            numbers = {t for t, _, _ in rows if t is not None}
            faults = plain_faults(rows)
            assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
            assert [got.blank, got.duplicate, got.truncated] == [faults.count(f) for f in C.FAULTS]
            initials = [r[:1] for _, r, _ in rows]
            assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            cost, audit, repaired = plain_repair(rows, costs)
            assert (got.cost, got.audit) == (cost, audit)
            assert got.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{x}" for r, x in repaired).encode()).hexdigest()


def test_long_conversations_need_no_long_numbers():
    rng = random.Random(1)
    rows = [(k, rng.choice(["user", "assistant", "system"]), rng.choice(["a.", "b", "", f"{k}."])) for k in range(300)]
    turns = [C.Turn(role[:1], fault) for (_, role, _), fault in zip(rows, plain_faults(rows))]
    for costs in (C.Costs(), C.Costs(change_role=3, delete=7, insert=2, cut_off=1)):
        cost, edits = C.cheapest_edits(turns, costs)
        assert (cost, "".join(edits).translate(C.AUDIT)) == plain_repair(rows, costs)[:2]


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert C.repair_report(turns).collect() == []
