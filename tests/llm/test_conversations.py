"""Conversation operators against plain versions. All conversations here are made up for the tests."""

import heapq
import random
from collections import defaultdict
from hashlib import sha256

from wattline.llm.conversation_repair import repair_conversations
from wattline.llm.conversation_trie import prefix_trie

COLUMNS = "conv_id long, turn long, role string, text string, audit long, depth string"
SPACE = " \t\n\v\f\r"


def turns_table(spark, conversations: dict):
    rows = [(c, i, role, text, 5, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.shuffle(rows)
    return spark.createDataFrame(rows, COLUMNS)


def plain_trie(conversations: dict) -> set:
    members, ends, children = defaultdict(set), defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        path = tuple((role or "", text or "") for role, text in turns)
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].add(c)
            if d:
                children[path[:d - 1]].add(path[:d])
    rows = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        rows.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]),
                  sum(not children[n] for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                  sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return rows


def test_trie_equals_a_plain_one(spark):
    random.seed(5)
    pool = [("user", "hi"), ("assistant", "yes é"), ("user", "go\U0001F600"), (None, "x"), ("", "x"), ("user", None)]
    conversations = {c * 7000 - 50_000: [random.choice(pool[:random.choice([1, 2, 6])]) for _ in range(random.choice([0, 1, 2, 3, 5, 9]))] for c in range(150)}
    conversations |= {c: [("user", "same"), ("assistant", "same")] for c in range(60)} | {-3: [("user", "long " * 9000)] * 300}
    known = spark.createDataFrame([(c,) for c in conversations] + [(None,), (1,)], "conv_id long")
    turns = turns_table(spark, conversations)
    for cells in (1 << 27, 1 << 15):
        found = [tuple(r) for r in prefix_trie(turns, known, cells).collect()]
        assert len(found) == len(set(found)) and set(found) == plain_trie(conversations)
    with_turns = {c: t for c, t in conversations.items() if t}
    assert {tuple(r) for r in prefix_trie(turns).collect()} == plain_trie(with_turns)
    assert prefix_trie(turns.limit(0)).count() == 0


def cheapest(turns: list) -> tuple:
    """All repairs in the order of cost and letters, without any stored costs."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, i, last, lines = heapq.heappop(queue)
        if i == len(turns) and last in ("", "a"):
            return cost, letters, "\n".join(lines)
        if (i, last) in done:
            continue
        done.add((i, last))
        put = lambda price, letter, i, last, *line: heapq.heappush(queue, (cost + price, letters + letter, i, last, (*lines, *line)))
        forced = "assistant" if last == "u" else "user"
        put(3, "I", i, forced[0], f"{forced}:")
        if i < len(turns):
            role, text, fault = turns[i]
            put(4, "D", i + 1, last)
            if fault in (None, "truncated"):
                more = 3 if fault else 0
                put(3 + more, "R", i + 1, forced[0], f"{forced}:{text}")
                if role[:1] and role[:1] in follows[last]:
                    put(more, "K", i + 1, role[:1], f"{role}:{text}")


def plain_repair(turns: list) -> tuple:
    seen, marked = set(), []
    for role, text in turns:
        role, text = role or "", text or ""
        fault = "blank" if not text.strip(SPACE) else "duplicate" if (role, text) in seen else None if text.strip(SPACE)[-1] in ".!?" else "truncated"
        seen.add((role, text))
        marked.append((role, text, fault))
    count = [sum(m[2] == f for m in marked) for f in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
    cost, letters, lines = cheapest(marked)
    return 0, *count, illegal, cost, letters, sha256(lines.encode()).hexdigest()


def test_repairs_equal_a_plain_search(spark):
    random.seed(6)
    roles, texts = ["user", "user", "assistant", "assistant", "system", "tool", None, ""], ["Yes.", "No!", "So?\n", "cut", " \t", None, "é.", "a\U0001F600"]
    conversations = {c: [(random.choice(roles), random.choice(texts) if i % 3 else f"text {i}.") for i in range(random.choice([0, 1, 2, 4, 8, 15]))] for c in range(300)}
    conversations |= {1000: [(r, f"{i}.") for i in range(1200) for r in ("user", "assistant")], 1001: [("user", "word " * 100_000 + ".")], 1002: [("user", "Copy.")] * 900}
    known = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = repair_conversations(turns_table(spark, conversations), known).collect()
    assert len(found) == len(conversations)
    assert {r.conv_id: tuple(r)[1:] for r in found} == {c: plain_repair(t) for c, t in conversations.items()}


def test_odd_turn_numbers_and_keys(spark):
    rows = [(1, None, "user", "First."), (1, 3, "user", "Third."), (1, 7, "assistant", "Last."), (None, 1, "user", "Lost."), (2, 5, "user", "Copy."), (2, 5, "user", "Copy.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: (r.gaps, r.duplicate, r.illegal, r.cost, r.audit) for r in repair_conversations(turns).collect()}
    assert found == {1: (3, 0, 1, 3, "KIKK"), None: (0, 0, 0, 3, "KI"), 2: (0, 1, 1, 7, "KDI")}
    assert repair_conversations(turns.limit(0)).count() == 0
