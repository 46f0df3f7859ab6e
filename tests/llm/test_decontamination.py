import random
import re

import pytest

from shelfpulse.llm import queries
from shelfpulse.llm.decontamination import (
    CHUNK_TERMS,
    ContaminationRule,
    build_contamination_report,
    drop_contaminated,
)
from tests.llm.corpus import read_input_rows, random_text, table
from tests.support import values

BENCHMARK_DDL = "item_id long, text string"

# All benchmark questions below are synthetic.
QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market and then gives {1} a basket with {3} ripe plums. "
    "If {5} walks the same {6} {4} back home, how many plums does {1} still have?"
)
ITEM = QUESTION_TEMPLATE.format("Tom", "Ana", 5, 12, "miles", "Tom", 5)
SHORT_ITEM = "Which river runs through old Velmora?"
TABLE_ITEM = "Add 1 2 3 4 5 6 7 8 9 10 11 12"
MULTIWORD_SLOT_TEMPLATE = "When {0} sells {1} red kites at the fair, what is left?"
MULTIWORD_SLOT_ITEM = MULTIWORD_SLOT_TEMPLATE.format(
    "Ana Maria Costa", "two hundred forty-one"
)
LONG_ITEM = " ".join(
    f"Mary Ann {random_text(random.Random(seed), 50)}" for seed in range(2, 26)
)
ITEMS = [
    (9, ITEM),
    (1, ITEM),
    (1, ITEM),
    (2, SHORT_ITEM),
    (3, "Yes"),
    (4, None),
    (None, ""),
    (5, TABLE_ITEM),
]
ITEMS += [(6, MULTIWORD_SLOT_ITEM), (7, LONG_ITEM)]
RACE_TEMPLATE = "{} runs {} km in {} minutes. " * 3 + "Who is fastest?"
DOLLARS_TEMPLATE = "{} has {} dollars. " * 5
SORT_TEMPLATE = "Sort the values " + "{}, " * 20 + "and stop."
ITEMS += [
    (10, RACE_TEMPLATE.format("Tom", 5, 20, "Ana", 8, 30, "Bob", 9, 40)),
    (11, SORT_TEMPLATE.format(*range(100, 120))),
]
ITEMS += [
    (12, DOLLARS_TEMPLATE.format("Tom", 1, "Ana", 2, "Bob", 3, "Ida", 4, "Lev", 5))
]
PETS_TEMPLATE = (
    "{} has {} cats and {} dogs and {} fish. How many pets are there in all?"
)
UNSPACED_ITEM = (
    "小明每天早上走路去学校然后把篮子里的苹果分给同学请问他最后还剩下多少苹果"
)
INSTRUCTION = "read the following question with great care and then answer it with a single short sentence"
TASKS = [random_text(random.Random(seed), 6) for seed in range(100, 130)]
ITEMS += [(13, PETS_TEMPLATE.format("Tom", 3, 3, 4)), (14, UNSPACED_ITEM)]
ITEMS += [(item_id, f"{INSTRUCTION} {task}") for item_id, task in enumerate(TASKS, 100)]

FILLER = random_text(random.Random(1), CHUNK_TERMS - 10)
CASES = {
    "verbatim": (ITEM, 1, False),
    "shouted": (ITEM.upper().replace(" ", "!!\n"), 1, False),
    "across stretches": (f"{FILLER} {ITEM} {FILLER}", 1, False),
    "at the end of a long text": (f"{FILLER} " * 200 + ITEM.lower(), 1, False),
    "item of several stretches": (f"{FILLER} {LONG_ITEM}", 7, False),
    "short item": (f"Quiz: {SHORT_ITEM} Nobody knew.", 2, False),
    "other values": (
        QUESTION_TEMPLATE.format("Éva", "Raj", "3.5", "twenty", "km", "Éva", "3.5"),
        1,
        True,
    ),
    "swapped names": (
        QUESTION_TEMPLATE.format("Ana", "Tom", 7, 9, "feet", "Ana", 7),
        1,
        True,
    ),
    "longer names": (
        QUESTION_TEMPLATE.format("Mary Ann", "Jean-Luc Roy", 7, 9, "km", "Mary Ann", 7),
        1,
        True,
    ),
    "longer numbers": (
        QUESTION_TEMPLATE.format(
            "Eva", "Raj", "twenty-five", "3 million", "km", "Eva", "twenty five"
        ),
        1,
        True,
    ),
    "longer names across stretches": (
        f"{FILLER} " + QUESTION_TEMPLATE.format("Li Na", "Bo", 7, 9, "km", "Li Na", 7),
        1,
        True,
    ),
    "shorter values": (MULTIWORD_SLOT_TEMPLATE.format("Bo", 7), 6, True),
    "long values in lower case": (MULTIWORD_SLOT_ITEM.lower(), 6, False),
    "an opener in lower case": (
        QUESTION_TEMPLATE.format("Eva", "Raj", 7, 9, "km", "Eva", 7).replace(
            ". If", "; if"
        ),
        1,
        True,
    ),
    "dense slots": (
        RACE_TEMPLATE.format("Eva", 6, 21, "Raj", 7, 33, "Kim", 4, 45),
        10,
        True,
    ),
    "dense slots throughout": (
        DOLLARS_TEMPLATE.format("Eva", 6, "Raj", 7, "Kim", 8, "Bo", 9, "Li", 10),
        12,
        True,
    ),
    "a run of slots across stretches": (
        f"{FILLER} " + SORT_TEMPLATE.format(*range(50, 70)),
        11,
        True,
    ),
    "dense slots with merged names": (
        RACE_TEMPLATE.format("Eva", 6, 21, "Eva", 7, 33, "Eva", 4, 45),
        None,
        False,
    ),
    "too few fixed terms": ("Add 21 22 23 24 25 26 27 28 29 30 31 32", None, False),
    "one surname changed": (
        QUESTION_TEMPLATE.format("Mary Ann", "Raj", 3, 20, "km", "Mary Lee", 3),
        None,
        False,
    ),
    "one name split in two": (
        QUESTION_TEMPLATE.format("Eva", "Raj", 3, 20, "km", "Kim", 3),
        None,
        False,
    ),
    "two names merged": (
        QUESTION_TEMPLATE.format("Eva", "Eva", 3, 20, "km", "Eva", 3),
        None,
        False,
    ),
    "one number split in two": (
        QUESTION_TEMPLATE.format("Eva", "Raj", 3, 20, "km", "Eva", 4),
        1,
        True,
    ),
    "numbers that were equal by chance": (
        PETS_TEMPLATE.format("Eva", 2, 6, 9),
        13,
        True,
    ),
    "split numbers in part of a template": (
        PETS_TEMPLATE.format("Eva", 2, 6, 9).removesuffix(" in all?"),
        None,
        False,
    ),
    "a script without spaces": (f"前言{UNSPACED_ITEM}后记", 14, False),
    "a shared instruction alone": (f"{INSTRUCTION} {TASKS[3].split()[0]}", None, False),
    "a shared instruction with its task": (f"{INSTRUCTION} {TASKS[3]}", 103, False),
    "a common phrase": ("she went to the market and then gives up", None, False),
    "only placeholders": ("Rows 21 22 23 24 25 26 27 28 29 30 31 32", None, False),
    "too short an item": ("Yes", None, False),
    "endless name and number": ("Ana " * 50_000 + "two " * 50_000, None, False),
    "null": (None, None, False),
    "empty": ("", None, False),
}


@pytest.fixture(scope="module")
def report(spark):
    documents_df = table(
        spark, [(doc_id, text) for doc_id, (text, *_) in enumerate(CASES.values())]
    )
    report_rows = build_contamination_report(
        documents_df, table(spark, ITEMS, BENCHMARK_DDL)
    ).collect()
    return dict(zip(CASES, sorted(report_rows), strict=True))


@pytest.mark.parametrize("case", CASES)
def test_classifies_contamination(report, case):
    row, (_, item_id, reparameterised) = report[case], CASES[case]
    assert (row.contaminated, row.item_id, row.reparameterised) == (
        item_id is not None,
        item_id,
        reparameterised,
    )
    assert row.coverage == row.n_items == row.contaminated


def test_flags_split_numbers_and_short_items(report):
    split_cases = [case for case, row in report.items() if row.numbers_split]
    assert split_cases == [
        "one number split in two",
        "numbers that were equal by chance",
    ]
    assert [case for case, row in report.items() if row.n_short_items] == [
        "too short an item"
    ]


SLOT_VALUES = {
    "name": ["Tom", "Ana", "Eva", "Raj"],
    "number": ["3", "7", "twelve"],
    "unit": ["km", "miles", "grams"],
}
SLOT_BY_VALUE = {
    value: slot for slot, slot_values in SLOT_VALUES.items() for value in slot_values
}


def plain_matched_tokens(
    document: list[str], item: list[str], rule: ContaminationRule = ContaminationRule()
) -> int:
    """Count item tokens in matching windows by trying every document offset. Return 0 if not contaminated."""
    all_matches, consistent_matches = set(), set()
    for offset in range(-len(item), len(document)):
        aligned = {
            i: (old, document[i + offset])
            for i, old in enumerate(item)
            if 0 <= i + offset < len(document)
        }
        windows = [set(range(i, i + rule.window)) for i in aligned]
        exact_hits = {i for i, (old, new) in aligned.items() if old == new}
        masked_hits = {
            i
            for i, (old, new) in aligned.items()
            if SLOT_BY_VALUE.get(old, old) == SLOT_BY_VALUE.get(new, new)
        }
        literal, template = (
            set().union(*filter(hits.issuperset, windows))
            for hits in (exact_hits, masked_hits)
        )
        substitutions = {
            slot: {aligned[i] for i in template if SLOT_BY_VALUE.get(item[i]) == slot}
            for slot in SLOT_VALUES
        }
        is_consistent = {
            slot: len(dict(pairs)) == len(pairs)
            for slot, pairs in substitutions.items()
        }
        names_distinct = len({new for _, new in substitutions["name"]}) == len(
            substitutions["name"]
        )
        fixed_count = sum(item[i] not in SLOT_BY_VALUE for i in template)
        if not (
            is_consistent["name"]
            and is_consistent["unit"]
            and names_distinct
            and fixed_count >= rule.min_fixed
        ):
            template = set()
        all_matches |= literal | template
        consistent_matches |= literal | template if is_consistent["number"] else literal
    matched_count = (
        len(all_matches) if len(all_matches) == len(item) else len(consistent_matches)
    )
    return (
        matched_count
        if matched_count >= min(rule.min_tokens, rule.min_coverage * len(item))
        else 0
    )


def test_random_templates_match_brute_force_reference(spark):
    rng = random.Random(3)
    items = [
        [
            rng.choice([*SLOT_BY_VALUE, *random_text(rng, 20).split()])
            for _ in range(rng.randint(10, 35))
        ]
        for _ in range(20)
    ]
    source_items = rng.choices(items, k=200)
    documents = []
    for item in source_items:
        substitutions = {
            value: rng.choice(SLOT_VALUES[slot])
            for value, slot in SLOT_BY_VALUE.items()
        }
        substituted = [
            substitutions.get(token, token) if rng.random() < 0.9 else token
            for token in item
        ]
        noisy = [
            token if rng.random() < 0.97 else random_text(rng, 1)
            for token in substituted
        ]
        documents.append(
            random_text(rng, rng.randrange(6)).split() + noisy[rng.choice([0, 0, 4]) :]
        )
    expected = list(map(plain_matched_tokens, documents, source_items))

    # Join with commas so that adjacent names and numbers are not merged into a single term.
    texts, item_texts = (
        list(enumerate(map(", ".join, token_lists)))
        for token_lists in (documents, items)
    )
    report_rows = sorted(
        build_contamination_report(
            table(spark, texts), table(spark, item_texts, BENCHMARK_DDL)
        ).collect()
    )
    assert [row.matched_tokens for row in report_rows] == expected
    assert (
        20 < expected.count(0) < 150
        and sum(row.reparameterised for row in report_rows) > 20
    )


def test_breaks_ties_by_lowest_item_id(spark):
    benchmark_df = table(spark, [(8, TASKS[0]), (7, TASKS[1])], BENCHMARK_DDL)
    row = build_contamination_report(
        table(spark, [(1, f"{TASKS[0]} {TASKS[1]}")]), benchmark_df
    ).first()
    assert (row.item_id, row.n_items) == (7, 2)


def test_keeps_clean_rows_with_null_or_duplicate_ids(spark):
    documents_df = table(
        spark,
        [
            (None, ITEM),
            (None, "clean"),
            (1, ITEM),
            (1, ITEM),
            (1, "clean"),
            (2, None),
            (2, None),
        ],
    )
    clean_df = drop_contaminated(documents_df, table(spark, ITEMS, BENCHMARK_DDL))
    assert clean_df.columns == documents_df.columns
    assert values(clean_df, "text") == [None, None, "clean", "clean"]


def test_accepts_empty_word_lists(spark):
    documents_df = table(
        spark,
        [
            (1, QUESTION_TEMPLATE.format("Eva", "Mary Ann", 7, 9, "miles", "Eva", 7)),
            (2, "clean"),
        ],
    )
    rule = ContaminationRule(number_words=(), units=(), openers=())
    assert values(
        drop_contaminated(documents_df, table(spark, ITEMS, BENCHMARK_DDL), rule),
        "doc_id",
    ) == [2]


def test_handles_empty_tables(spark):
    assert drop_contaminated(
        table(spark, []), table(spark, ITEMS, BENCHMARK_DDL)
    ).isEmpty()
    assert (
        drop_contaminated(
            table(spark, [(1, ITEM)]), table(spark, [], BENCHMARK_DDL)
        ).count()
        == 1
    )


def test_query_results_are_bounded_by_naive_ngram_overlap(spark, data_dir):
    def extract_ngrams(text: str | None, n: int) -> set[tuple]:
        tokens = re.findall(r"[^\W_]+", (text or "").lower())
        return set(zip(*(tokens[offset:] for offset in range(n))))

    def find_overlapping_doc_ids(n: int) -> set[int]:
        benchmark_ngrams = set().union(
            *(
                extract_ngrams(text, n)
                for (text,) in read_input_rows(data_dir, "benchmark", "text")
            )
        )
        return {
            doc_id
            for doc_id, text in read_input_rows(data_dir, "documents", "doc_id", "text")
            if extract_ngrams(text, n) & benchmark_ngrams
        }

    flagged_ids = set(
        values(
            queries.benchmark_decontamination(spark, data_dir).where("contaminated"),
            "doc_id",
        )
    )
    assert (
        set()
        < find_overlapping_doc_ids(13)
        <= flagged_ids
        <= find_overlapping_doc_ids(8)
    )
