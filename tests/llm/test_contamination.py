"""Leaks against a plain edit distance, and texts made of one character."""

import random
import time

from wattline.llm import contamination


def fewest_edits(item: str, text: str) -> int:
    """Between the item and any part of the text, by the whole table of edits."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


def test_edits_equal_a_plain_table():
    random.seed(4)
    items = [(i, "".join(random.choices("abcdefgh ij", k=random.choice([14, 60, 150])))) for i in range(12)]
    items = [(i, " ".join(t.split())) for i, t in items]
    index = contamination.index_items(items)
    for trial in range(60):
        i, item = random.choice(items)
        text = list(item)
        for _ in range(random.randrange(0, 12)):
            at = random.randrange(len(text))
            text[at:at + 1] = random.choice([[], ["x"], [text[at], "y"]])
        text = " ".join(("".join(random.choices("klmnop ", k=random.choice([0, 30]))) + "".join(text) + "qrs" * random.choice([0, 5])).split())
        found = {leak[0]: leak[3] for leak in contamination.leaks_in(text, index)}
        for other, its_text in items:
            edits = fewest_edits(its_text, text)
            if edits <= contamination.edit_budget(len(its_text)):
                assert found[other] == edits
            else:
                assert other not in found


def test_long_runs_of_one_character_take_no_longer():
    index = contamination.index_items([(1, "-" * 200), (2, "-" * 199 + "x")])
    began = time.process_time()
    found = {leak[0]: leak[3] for leak in contamination.leaks_in("-" * 300_000, index)}
    assert found == {1: 0, 2: 1} and time.process_time() - began < 20
    assert contamination.leaks_in("=" * 300_000, index) == []


def test_an_item_across_the_end_of_a_slice():
    item = "a passage that stands where one slice of a long text ends"
    index = contamination.index_items([(1, item)])
    before = "x" * (contamination.SLICE - 20)
    assert {leak[:2] for leak in contamination.leaks_in(before + item, index)} == {(1, len(before))}
