from itertools import combinations
from random import Random

from musterroll.operators.similarity import find_similar_pairs


def edit_distance(one, other):
    costs = list(range(len(other) + 1))
    for i, left_char in enumerate(one, start=1):
        diagonal, costs[0] = costs[0], i
        for j, right_char in enumerate(other, start=1):
            min_cost = min(
                costs[j] + 1, costs[j - 1] + 1, diagonal + (left_char != right_char)
            )
            diagonal, costs[j] = costs[j], min_cost
    return costs[-1]


def add_typos(rng, name):
    for _ in range(rng.choice([0, 0, 1, 1, 2])):
        position = rng.randint(0, len(name))
        insertion = rng.choice(["", "A", "𠀀", " "])
        delete_count = rng.randint(0, 1)
        name = name[:position] + insertion + name[position + delete_count :]
    return name


def test_similar_pairs_match_brute_force_comparison(frame):
    # Generate names ranging from empty to long; each block holds misspellings of one full name.
    rng, records = Random(0), []
    for block in range(60):
        lengths = [rng.choice([0, 1, 2, 3, 5, 8, 13, 40]) for _ in range(2)]
        names = ["".join(rng.choices("ABCÉ", k=length)) for length in lengths]
        for _ in range(12):
            records.append(
                (len(records), block, *(add_typos(rng, name) for name in names))
            )

    expected = {
        (left[0], right[0], distance)
        for left, right in combinations(records, 2)
        if left[1] == right[1]
        and (distance := sum(map(edit_distance, left[2:], right[2:]))) <= 2
    }
    names_df = frame("id int, block int, last string, first string", *records)
    pairs_df = find_similar_pairs(names_df, "id", ["block"], ["last", "first"])

    actual = pairs_df.select("one.id", "other.id", "distance").collect()
    assert len(expected) > 1000
    assert {(min(a, b), max(a, b), distance) for a, b, distance in actual} == expected
