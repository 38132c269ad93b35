import random
import re
import textwrap

from roadtally.llm import queries
from roadtally.llm.license_templates import TEMPLATES, Template
from roadtally.llm.licenses import scan_licenses
from roadtally.llm.tables import load
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    assert_no_python_udf_or_cross_join,
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)


def bigrams(text: str) -> set:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


TEMPLATE_BIGRAMS = [
    (template.license, bigrams(template.text)) for template in TEMPLATES
]


def brute_force_best_match(*passages: str) -> tuple:
    """Return the best ``(license, dice)`` match by comparing every passage with every template, without pruning."""
    bigram_sets = map(bigrams, passages)
    scores = [
        (
            name,
            2
            * len(passage_set & template_set)
            / (len(passage_set) + len(template_set)),
        )
        for passage_set in bigram_sets
        for name, template_set in TEMPLATE_BIGRAMS
    ]
    return max(
        (match for match in scores if match[1] >= 0.8),
        key=lambda match: match[1],
        default=(None, None),
    )


def brute_force_best_window_match(text: str) -> tuple:
    """Return the best ``(license, dice)`` match for a text without punctuation.

    Each template is compared with the whole text and with every sliding window of the template's length, without pruning.
    """
    words, scores = text.lower().split(), []
    text_bigrams = list(zip(words, words[1:]))
    for template, (name, template_set) in zip(TEMPLATES, TEMPLATE_BIGRAMS):
        window_size = len(re.findall(r"[^\W_]+", template.text)) - 1
        for window_set in map(
            set,
            [
                text_bigrams,
                *(
                    text_bigrams[i : i + window_size]
                    for i in range(len(text_bigrams) - window_size + 1)
                ),
            ],
        ):
            scores.append(
                (
                    name,
                    2
                    * len(window_set & template_set)
                    / (len(window_set) + len(template_set)),
                )
            )
    return max(
        (match for match in scores if match[1] >= 0.8),
        key=lambda match: match[1],
        default=(None, None),
    )


def test_query_matches_line_by_line_brute_force(spark, corpus_dir):
    texts = load(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    result = queries.license_matches(spark, corpus_dir)
    assert_same_rows(
        result.drop("licenses"),
        [
            (doc_id, *brute_force_best_match(*text.split("\n")))
            for doc_id, text in texts
        ],
    )
    assert_no_python_udf_or_cross_join(result)


def test_pruning_preserves_matches_for_truncated_padded_or_edited_templates(spark):
    rng, texts = random.Random(1), []
    for template in [*TEMPLATES[:11] * 12, *TEMPLATES]:
        words = re.findall(r"[^\W_]+", template.text)
        words = words[
            rng.randint(0, len(words) // 5) : len(words)
            - rng.randint(0, len(words) // 5)
        ]
        words[rng.randrange(len(words))] = "changed"
        texts.append(
            " ".join([*words, generate_text(1, rng.randint(0, len(words) // 4))])
        )
    expected = [
        (doc_id, *brute_force_best_window_match(text))
        for doc_id, text in enumerate(texts)
    ]
    assert 50 < sum(name is not None for _, name, _ in expected) < len(texts) - 50
    assert_same_rows(
        scan_licenses(documents(spark, enumerate(texts))).select(
            "doc_id", "license", "dice"
        ),
        expected,
    )


def test_edge_case_rows_and_embedded_licenses(spark):
    paragraphs = (
        textwrap.fill(paragraph, 60) for paragraph in TEMPLATES[3].text.split("\n\n")
    )
    header = textwrap.indent(
        "Copyright (c) Nobody\n\n" + "\n\n".join(paragraphs), "# ", lambda _: True
    )
    edge_cases = [
        (1, None, []),
        (2, "", []),
        (3, f"{header}\n\n{generate_text(1, 100_000)}", ["BSD-3-Clause"]),
        (4, "He lost his driving license under the bridge.", []),
        (
            None,
            "By Nobody. ALL RIGHTS RESERVED! Released under the MIT license",
            ["MIT", "All-Rights-Reserved"],
        ),
        (5, "// SPDX-License-Identifier: GPL-2.0", ["GPL-2.0"]),
        (5, "// SPDX-License-Identifier: GPL-2.0", ["GPL-2.0"]),
        (5, "another text", []),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [row[:2] for row in edge_cases]),
        "license",
        "passage",
        "doc_key",
    )
    result = scan_licenses(docs_df)
    assert_same_rows(result.select("doc_id", "text", "licenses"), edge_cases)
    assert_columns_preserved(result, "passage", "doc_key")


def test_wrapped_licenses_are_found_in_long_texts_without_blank_lines(spark):
    texts, expected = [], []
    for template in TEMPLATES[:15]:
        for width in (30, 72, 10_000):
            wrapped = textwrap.fill(template.text, width, break_long_words=False)
            expected.append((len(texts), template.license, 1.0, [template.license]))
            texts.append(
                f"{generate_text(1, 500 + 37 * len(texts))} {wrapped} {generate_text(2, 2000)}"
            )
    assert_same_rows(
        scan_licenses(documents(spark, enumerate(texts))).drop("text"), expected
    )


def test_truncated_and_adjacent_licenses_are_found_in_long_texts(spark):
    mit, _, bsd_2_clause, bsd_3_clause = (
        textwrap.fill(template.text, 72) for template in TEMPLATES[:4]
    )
    truncated_mit = textwrap.fill(" ".join(mit.split()[:118]), 72)
    bodies = [
        truncated_mit,
        f"{bsd_3_clause}\n{truncated_mit}\n{bsd_2_clause}",
        "\n".join(mit.split("\n")[:6]),
    ]
    texts = [
        f"{generate_text(1, 900)}\n{body}\n{generate_text(2, 900)}" for body in bodies
    ]
    expected = [
        (0, *brute_force_best_match(truncated_mit), ["MIT"]),
        (1, "BSD-2-Clause", 1.0, ["BSD-2-Clause", "BSD-3-Clause", "MIT"]),
        (2, None, None, []),
    ]
    assert_same_rows(
        scan_licenses(documents(spark, enumerate(texts))).drop("text"), expected
    )


def test_custom_templates_break_ties_by_order_and_threshold_is_inclusive(spark):
    templates = [Template("first", "a b c d e f"), Template("second", "a b c d e g")]
    result = scan_licenses(
        documents(spark, [(1, "a b c d e x"), (2, "a b c d x y")]), templates
    )
    assert_same_rows(
        result.select("doc_id", "license", "dice"), [(1, "first", 0.8), (2, None, None)]
    )


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
