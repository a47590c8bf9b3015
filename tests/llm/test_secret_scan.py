import random
import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from kioskledger.llm.queries import secret_findings
from kioskledger.llm.runtime import stored
from kioskledger.llm.secret_scan import (
    GENERIC_RULES,
    RULES,
    SecretRule,
    redacted,
    with_secrets,
)
from kioskledger.llm.trigram_index import find_candidates, build_trigram_index
from kioskledger.llm.trigram_queries import MATCH_ALL, AllOf, AnyOf, build_trigram_query
from tests.llm.corpora import (
    collect_by_id,
    make_doc,
    documents,
    make_numbered_docs,
    run_on_edge_cases,
    prose,
    write_corpus,
)

# All credentials in this file are fake test values.
EXAMPLES = {
    "assign": 'API_KEY" : "' + "Zz9" * 4,
    "access": "AKIA" + "Q7" * 7,
    "hex": "0123456789abcdef",
    "github": "ghp_" + "Zx" * 18,
    "slack": "xoxb-" + "Zx" * 6,
    "google": "AIza" + "Z" * 35,
    "stripe": "sk_live_" + "Zx" * 8,
    "jwt": ".".join(["eyJ" + "Zx" * 5] * 3),
    "bearer": "Bearer " + "Zx" * 12,
    "url_password": "https://nobody:nothing@example.com",
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nZx==\n-----END TEST PRIVATE KEY-----",
}
PLAIN_RULES = [
    GENERIC_RULES[0],
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", "[0-9a-f]+", min_length=16),
    *RULES[3:],
]


def brute_force_scan(text, full_match_kinds=()):
    secrets = [
        {
            "start": match.start(0 if rule.kind in full_match_kinds else rule.group),
            "end": match.end(rule.group),
            "kind": rule.kind,
        }
        for rule in PLAIN_RULES
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return sorted(secrets, key=lambda secret: secret["start"])


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(part, text) for part in query.parts
    )


def test_trigram_query_follows_regex_structure():
    alternation = AnyOf(frozenset({"abc", AllOf(frozenset({"wxy", "xyz"}))}))
    assert build_trigram_query(r"(?i)(ABC|wxyz)\s+k[e]y\d*") == AllOf(
        frozenset({alternation, "key"})
    )
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern",
    ["ab", "abc|d", "(abc)*", "été", r"\p{L}abc", "[a[b]]cd", "[a-c&&b]xy", "(?iu)ask"],
)
def test_pattern_without_required_trigram_falls_back_to_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "bc", "Abc", "cabd", "[ab]", "[^a]", "[a-d]", ".", "é", r"\b", "(?=a)"]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{1,3}"])
        ),
    ),
    max_leaves=7,
)
TEXTS = st.lists(
    st.sampled_from(["a", "b", "c", "d", "bc", "Abc", "cabd", "é", " "]), max_size=12
)


@settings(max_examples=600, deadline=None, derandomize=True, database=None)
@given(PATTERNS, TEXTS.map("".join))
def test_trigram_query_has_no_false_negatives(pattern, text):
    for match in re.finditer(pattern, text):
        assert matches_query(build_trigram_query(pattern), match[0])


def test_stored_index_returns_only_documents_with_all_trigrams(spark):
    rows = [
        make_doc(3, "a TOKEN"),
        make_doc(63, "tok oke ken"),
        make_doc(5, "tok ken"),
        make_doc(-1, "étoken"),
    ]
    index = stored(build_trigram_index(documents(spark, rows)))
    candidates_df = find_candidates(index, {"admitted": build_trigram_query("token")})
    assert dict(candidates_df.collect()) == {0: (1 << 3) - (1 << 63), -1: -(1 << 63)}


def test_only_candidates_are_verified_unless_rule_has_no_trigram(spark):
    docs_df = documents(
        spark, make_numbered_docs([f"{EXAMPLES['access']} {EXAMPLES['hex']}"] * 2)
    )
    rows_by_id = collect_by_id(
        with_secrets(docs_df, index=build_trigram_index(docs_df.filter("doc_id = 1")))
    )
    kinds = [
        [secret["kind"] for secret in rows_by_id[doc_id]["secrets"]]
        for doc_id in (0, 1)
    ]
    assert kinds == [["hex"], ["access", "hex"]]


def test_indexed_scan_matches_brute_force_scan(spark):
    rng = random.Random(2)
    fragments = [
        *EXAMPLES.values(),
        "token=",
        "Secret",
        ": ",
        " ",
        "\n",
        "😀 ",
        "AKIA",
        "f00d",
        "'",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(400)]
    texts += ["token=secret: " + "z" * 20, f"é {EXAMPLES['hex']} " * 20_000, prose(0)]
    rows = [
        make_doc(rng.choice([None, i, i // 2]), text) for i, text in enumerate(texts)
    ]
    results = with_secrets(documents(spark, rows)).toArrow().to_pylist()

    assert len(results) == len(rows)
    assert {secret["kind"] for row in results for secret in row["secrets"]} == set(
        EXAMPLES
    )
    for row in [*results, *run_on_edge_cases(spark, with_secrets)]:
        assert row["secrets"] == brute_force_scan(row["text"])


def test_overlapping_secrets_are_redacted_once(spark):
    texts = [f"😀 password=Z{EXAMPLES['hex']}Z, {EXAMPLES['access']}", "nothing", None]
    scanned_df = with_secrets(documents(spark, make_numbered_docs(texts)))
    redacted_by_id = collect_by_id(
        scanned_df.withColumn("text", redacted(col("text"), col("secrets")))
    )
    expected = ["😀 password=[REDACTED], [REDACTED]", "nothing", None]
    assert [redacted_by_id[doc_id]["text"] for doc_id in range(3)] == expected


def test_secret_findings_spans_and_digest_match_brute_force_scan(spark, tmp_path):
    def format_spans(secrets):
        return ",".join("{kind}:{start}:{end}".format(**secret) for secret in secrets)

    texts = [
        f"😀 token={EXAMPLES['hex']}",
        None,
        " é ".join(reversed(EXAMPLES.values())),
    ]
    findings = collect_by_id(
        secret_findings(spark, write_corpus(tmp_path, make_numbered_docs(texts)))
    )
    assert findings[0]["spans"] == "assign:2:24,hex:8:24"
    for doc_id, secrets in enumerate(
        brute_force_scan(text, ["assign"]) for text in texts
    ):
        generic_spans = format_spans(
            s for s in secrets if s["kind"] in ("assign", "access", "hex")
        )
        assert findings[doc_id]["spans"] == format_spans(secrets)
        assert (
            findings[doc_id]["base_sha256"]
            == sha256(generic_spans.encode()).hexdigest()
        )


def test_assignment_span_starts_at_keyword_but_min_length_applies_to_value(
    spark, tmp_path
):
    expected = {
        "é PassWord' : '" + "z" * 12: "assign:2:27",
        "password = " + "z" * 11: "",
        "token=" + EXAMPLES["access"]: "assign:0:24,access:6:24",
        "0" * 15 + "apikey=" + "z" * 12: "hex:0:16,assign:15:34",
        "to\u212aen=" + "z" * 12: "",
    }
    findings = collect_by_id(
        secret_findings(
            spark, write_corpus(tmp_path, make_numbered_docs(list(expected)))
        )
    )
    for doc_id, spans in enumerate(expected.values()):
        assert findings[doc_id]["spans"] == spans
        assert findings[doc_id]["n_assign"] == spans.count("assign")
        assert findings[doc_id]["base_sha256"] == sha256(spans.encode()).hexdigest()
