"""Conversation repair against all possible edits. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from audiencelab.llm import conversation_repair as repair


def best_by_hand(turns, inserts=2):
    """Try every edit of every turn, with new turns anywhere."""
    best = None
    for letters in itertools.product("KRD", repeat=len(turns)):
        fixed, cost, possible = [], 0, True
        for letter, (initial, fault) in zip(letters, turns):
            if letter == "D":
                cost += 2
                fixed.append(("D", ""))
                continue
            possible &= fault not in ("blank", "duplicate")
            cost += 5 * (fault == "truncated") + (letter == "R")
            fixed.append((letter, initial if letter == "K" else "?"))
        if not possible:
            continue
        for places in itertools.chain.from_iterable(itertools.combinations_with_replacement(range(len(turns) + 1), n) for n in range(inserts + 1)):
            audit, roles = "", ""
            for at in range(len(turns) + 1):
                audit += "I" * places.count(at) + (fixed[at][0] if at < len(turns) else "")
                roles += "?" * places.count(at) + (fixed[at][1] if at < len(turns) else "")
            # A relabelled or new turn may be a user's or an assistant's.
            fits = any(re.fullmatch("(s?(ua)+)?", roles.replace("?", "{}").format(*own)) for own in itertools.product("ua", repeat=roles.count("?")))
            if fits and (best is None or (cost + 5 * len(places), audit) < best):
                best = cost + 5 * len(places), audit
    return best


def test_cheapest_edits_match_all_edits():
    rng = random.Random(4)
    for _ in range(150):
        turns = [(rng.choice("suuaat"), rng.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(rng.randrange(5))]
        assert repair.cheapest_edits(turns) == best_by_hand(turns), turns


def test_long_conversations_take_proportional_time():
    rng = random.Random(1)
    turns = [("ua"[k % 2] if rng.random() < 0.8 else rng.choice("sua"), rng.choice([None] * 9 + ["truncated"])) for k in range(4000)]
    cost, audit = repair.cheapest_edits(turns)
    assert len(audit) - audit.count("I") == 4000 and 0 < cost < 4000


def test_conversations_are_repaired(spark):
    talks = {
        1: [(0, "user", "Hi."), (1, "assistant", "Hello.")],
        2: [(0, "user", "Hi."), (0, "user", "Hi."), (3, "user", "Well?"), (None, "system", "Be kind.")],
        3: [(0, "user", " \n"), (1, None, None)],
        4: [(0, "user", "Ends here"), (1, "assistant", "Yes! ")],
        None: [(5, "assistant", "So.")],
    }
    rows = [(conv, *turn, "x", 0) for conv, turns in talks.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, audit string, place int")
    plans = repair.plan_repairs(turns)
    found = {r.conv_id: tuple(r)[1:8] for r in plans.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (2, 0, 1, 0, 2, 3, "KKDR"),
        3: (0, 2, 0, 0, 1, 4, "DD"),
        4: (0, 0, 0, 1, 0, 4, "DD"),
        None: (0, 0, 0, 0, 0, 2, "D"),
    }
    fixed = repair.repaired_turns(turns, plans)
    texts = {}
    for row in sorted(fixed.collect(), key=lambda r: (r.conv_id, r.place)):
        texts.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    assert texts == {1: ["user:Hi.", "assistant:Hello."], 2: ["system:Be kind.", "user:Hi.", "assistant:Well?"]}
    digests = {r.conv_id: r.sha256 for r in repair.conversation_digests(fixed).collect()}
    assert digests == {conv: hashlib.sha256("\n".join(lines).encode()).hexdigest() for conv, lines in texts.items()}
    assert repair.repaired_turns(turns.limit(0), repair.plan_repairs(turns.limit(0))).collect() == []
