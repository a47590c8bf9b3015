import random
from collections import Counter

from kioskledger.llm.line_frequency import LineLimits, with_frequent_lines_removed
from kioskledger.llm.queries import quality_rule_verdicts
from kioskledger.llm.text_statistics import STATISTIC_COLUMNS, with_text_statistics
from tests.llm.corpora import (
    collect_by_id,
    make_doc,
    documents,
    make_numbered_docs,
    run_on_edge_cases,
    prose,
    split_words,
    write_corpus,
)

FOOTER = "Sign up for our newsletter"


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return [
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_statistics_match_reference(spark):
    rng = random.Random(1)
    parts = ["a", "b", "ab", "#", "é<", " ", " ", " ", "\n", "\r"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)]
    rows = with_text_statistics(
        documents(spark, make_numbered_docs([*texts, "a a a a", "a b c"]))
    ).collect()
    for row in [*rows, *run_on_edge_cases(spark, with_text_statistics)]:
        assert [row[name] for name in STATISTIC_COLUMNS] == reference_statistics(
            row["text"]
        )


def test_query_removes_same_frequent_lines_as_reference(spark, tmp_path):
    rng = random.Random(2)
    boilerplate = [prose(f"stock {n}", 9).replace("\n", " ") for n in range(12)]
    rows = []
    for n, host in enumerate(["large"] * 90 + ["small"] * 14 + [None] * 30):
        lines = rng.choices(["", *boilerplate], range(13, 0, -1), k=6) + prose(
            n, n
        ).split("\n")
        rng.shuffle(lines)
        rows.append(
            make_doc(
                n, "\n".join(rng.choice([x, f" {x.upper()}"]) for x in lines), host
            )
        )

    def line_key(row, line):
        return row["source"], *split_words(line.lower())

    docs_per_host = Counter(row["source"] for row in rows)
    doc_frequency = Counter(
        k for row in rows for k in {line_key(row, x) for x in row["text"].split("\n")}
    )
    frequent_keys = {
        k
        for k, n in doc_frequency.items()
        if k[1:] and n > min(20, max(5, docs_per_host[k[0]] / 2))
    }
    rows_by_id = collect_by_id(
        quality_rule_verdicts(spark, write_corpus(tmp_path, rows))
    )
    assert {host for host, *_ in frequent_keys} == set(docs_per_host)
    for row in rows:
        clean_text = "\n".join(
            x for x in row["text"].split("\n") if line_key(row, x) not in frequent_keys
        )
        actual = rows_by_id[row["doc_id"]]
        remaining_words = len(split_words(clean_text))
        assert (actual["clean_text"], actual["removed_words"]) == (
            clean_text,
            actual["n_words"] - remaining_words,
        )
        assert actual["kept"] == (
            not actual["base_failed"] and remaining_words >= 0.3 * actual["n_words"]
        )


def test_frequent_lines_are_removed_per_host(spark):
    variants = [FOOTER, FOOTER.upper(), f"  {FOOTER.replace(' ', '\t')}\r"]
    rows = [
        make_doc(n, f"{prose(n)}\n\n{variants[n % 3]}\nend {n}", "shop")
        for n in range(4)
    ]
    rows += [
        make_doc(n, f"{FOOTER}\n{prose(n)}\n{FOOTER}", "blog") for n in range(4, 7)
    ]
    rows += [
        rows[-1] | {"doc_id": 7, "source": None},
        make_doc(8, f"{FOOTER}\nhello", "shop"),
    ]
    limits = LineLimits(max_documents=3)
    rows_by_id = collect_by_id(
        with_frequent_lines_removed(documents(spark, rows), limits=limits)
    )

    assert all(
        rows_by_id[n]["clean_text"] == f"{prose(n)}\n\nend {n}" for n in range(4)
    )
    assert all(
        rows_by_id[n]["clean_text"] == rows_by_id[n]["text"] for n in range(4, 8)
    )
    removed_counts = [
        (rows_by_id[n]["removed_lines"], rows_by_id[n]["removed_words"]) for n in (0, 4)
    ]
    assert removed_counts == [(1, 5), (0, 0)]
    assert [n for n, row in rows_by_id.items() if row["depleted"]] == [8]


def test_removes_lines_present_in_most_documents_of_a_small_host(spark):
    def make_host_docs(host, num_docs):
        texts = [
            f"{prose(num_docs * 100 + n)}\n{FOOTER * (n < 6)}" for n in range(num_docs)
        ]
        return [
            make_doc(num_docs * 100 + n, text, host) for n, text in enumerate(texts)
        ]

    cleaned_df = with_frequent_lines_removed(
        documents(spark, make_host_docs("small", 11) + make_host_docs("larger", 12))
    )
    removed_counts = dict(cleaned_df.groupBy("source").sum("removed_lines").collect())
    assert removed_counts == {"small": 6, "larger": 0}


def test_edge_case_rows_are_counted_once_and_empty_rows_are_flagged_depleted(spark):
    limits = LineLimits(max_documents=2, always_allowed=2)
    for row in run_on_edge_cases(
        spark, lambda docs: with_frequent_lines_removed(docs, limits=limits)
    ):
        assert row["depleted"] == (not split_words(row["text"]))
        assert (row["clean_text"], row["removed_lines"]) == (row["text"], 0)
