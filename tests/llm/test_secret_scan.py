"""All credentials in this file are fake test data."""

import hashlib
import itertools
import random
import re
from unittest import mock

from tests.llm.corpus import create_test_df, random_text, sample_rows, sorted_tuples
from tidepanel.llm import secret_scan
from tidepanel.llm.queries import document_secrets
from tidepanel.llm.secret_scan import OwnershipConfig, redact_secrets, scan_secrets

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
RULES_BY_KIND = {
    "assign": (re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}
HEX, OTHER_HEX = (hashlib.sha1(seed).hexdigest() for seed in (b"one", b"two"))
HIGH_ENTROPY_TOKEN = "zq_Xy7Lm2Pw9Rt4Vb6Nk1Jh3"


def reference_spans(text, whole_matches=False):
    spans = [
        (match.start(0 if whole_matches else group), rank, kind, match.end(group))
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            RULES_BY_KIND.items()
        )
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_base_findings_match_brute_force(spark):
    rng = random.Random(5)
    fragments = [
        *(
            "token",
            "PassWord",
            "api_key",
            "APIKEY",
            "ſecret",
            "=",
            ": ",
            '"',
            "'",
            " ",
            "\n",
        ),
        *("AKIA", "ABCDEFGH23456789", "0123456789ab", "abc", "😀", "é", "=x.y/z+12"),
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += [
        None,
        "",
        "token:token:abcdefg",
        HEX,
        "f" * 200_000,
        f"é token={HEX}\n" * 3000,
    ]
    docs = [*enumerate(texts), (0, texts[0]), (1, f"secret='{HEX}'"), (None, HEX)]
    result = scan_secrets(create_test_df(spark, docs)).collect()
    actual = [
        (
            row.doc_id,
            [(f.kind, f.start, f.end) for f in row.findings if f.kind in RULES_BY_KIND],
        )
        for row in result
    ]
    assert sorted_tuples(actual) == sorted_tuples(
        (doc_id, reference_spans(text)) for doc_id, text in docs
    )


def test_detects_single_min_length_secret_at_any_position(spark):
    keywords = ["PASSWORD", "passwd", "Secret", "token", "apikey", "API_KEY"]
    separators = ["=", ":", '"=', "' : '", "   =  "]
    secrets = [
        f"{keyword}{sep}a.b/c1"
        for keyword, sep in itertools.product(keywords, separators)
    ]
    secrets += ["AKIA" + "Z" * 16, HEX[:24], HIGH_ENTROPY_TOKEN[:20]]
    texts = [
        "".join(parts)
        for parts in itertools.product(["", "😀", "\n"], secrets, ["", " é"])
    ]
    result = scan_secrets(create_test_df(spark, enumerate(texts))).collect()
    assert [len(row.findings) for row in result] == [1] * len(texts)


def test_ownership_counts_match_brute_force(spark):
    rng = random.Random(6)
    secrets = [hashlib.sha1(b"%d" % n).hexdigest() for n in range(40)]
    zipf_weights = [1 / rank for rank in range(1, 41)]
    docs = [
        (
            n,
            " and ".join(rng.choices(secrets, zipf_weights, k=2)),
            None,
            f"owner{n % 4}",
        )
        for n in range(90)
    ]
    for doc_id, findings in scan_secrets(
        create_test_df(spark, docs + docs[:20])
    ).collect():
        assert len(findings) == 2
        for finding in findings:
            matching_docs = [
                doc
                for doc in docs
                if docs[doc_id][1][finding.start : finding.end] in doc[1]
            ]
            owners = {doc[3] for doc in matching_docs}
            assert (finding.n_owners, finding.n_repositories) == (
                len(owners),
                len(matching_docs),
            )
            assert (finding.verdict == "example") == (
                len(owners) >= 3 and len(matching_docs) >= 5
            )


def make_documents_with_secrets():
    docs = [(n, f"😀 token = '{HEX}' ok", None, f"owner{n % 4}") for n in range(60)]
    docs += [(n, f"é {OTHER_HEX} ok", None, "one owner") for n in range(60, 70)]
    docs += [(n, "api_key: k3J9xQ2mZ8 ok", None, f"owner{n}") for n in (70, 71)]
    docs += [
        (72, "password=changeme ok", None, None),
        (73, f"use {HIGH_ENTROPY_TOKEN} ok", None, "solo"),
    ]
    docs += [
        (n, f"use {HIGH_ENTROPY_TOKEN[::-1]} ok", None, f"owner{n}") for n in (74, 75)
    ]
    return [
        *docs,
        docs[-1],
        (76, f"secret=a{HIGH_ENTROPY_TOKEN}{HEX[1:]}z ok", None, "solo"),
        (77, None),
    ]


def test_ownership_separates_examples_from_live_credentials(spark, tiny_tasks):
    result = scan_secrets(
        create_test_df(spark, make_documents_with_secrets())
    ).collect()
    findings_by_doc = {
        row.doc_id: [(f.kind, f.verdict, f.n_owners, f.n_repositories) for f in row[1]]
        for row in result
    }
    assert findings_by_doc[0] == [
        ("assign", "example", 4, 60),
        ("hex", "example", 4, 60),
    ]
    assert findings_by_doc[60] == [("hex", "live", 1, 10)]
    assert findings_by_doc[70] == [("assign", "shared", 2, 2)]
    assert findings_by_doc[72] == [("assign", "weak", 1, 1)]
    assert findings_by_doc[73] == [("owned", "live", 1, 1)]
    assert findings_by_doc[74] == findings_by_doc[77] == []
    assert [kind for kind, *_ in findings_by_doc[76]] == ["assign", "hex"]


def test_redacts_all_secrets_except_examples(spark):
    docs_df = create_test_df(
        spark,
        [*make_documents_with_secrets(), (78, random_text(random.Random(1), 50_000))],
    )
    redacted_df = redact_secrets(docs_df, marker="#")
    assert (
        redacted_df.columns == docs_df.columns
        and redacted_df.count() == docs_df.count()
    )
    before, after = (
        dict(df.select("doc_id", "text").collect()) for df in (docs_df, redacted_df)
    )
    expected_changes = {
        **dict.fromkeys(range(60, 70), "é # ok"),
        **dict.fromkeys([70, 71], "api_key: # ok"),
        **{72: "password=# ok", 73: "use # ok", 76: "secret=# ok"},
    }
    assert after == before | expected_changes


def test_documents_without_secrets_skip_shuffle_join(spark, tiny_tasks):
    clean_docs = [(n, f"note: {random_text(random.Random(n), 20)}") for n in range(50)]
    clean_docs += [(50, None), (51, "")]
    with mock.patch.object(
        secret_scan, "attach", wraps=secret_scan.attach
    ) as attach_spy:
        redacted_df = redact_secrets(
            create_test_df(spark, [*clean_docs, (0, HEX), (None, HEX)]), marker="#"
        )
    assert [call.args[0].count() for call in attach_spy.call_args_list] == [2, 2]
    actual = redacted_df.select("doc_id", "text").collect()
    assert sorted_tuples(actual) == sorted_tuples([*clean_docs, (0, "#"), (None, "#")])


def test_repositories_are_counted_per_owner(spark):
    docs_df = create_test_df(
        spark, [(n, HEX, "same name", f"owner{n % 2}") for n in range(9)]
    )
    (finding,) = (
        scan_secrets(docs_df, OwnershipConfig(repository="lang")).first().findings
    )
    assert (finding.n_owners, finding.n_repositories) == (2, 2)


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(create_test_df(spark, [])).collect() == []


def test_scans_sample_data_without_python_udfs(spark, sample_dir, plans_run):
    result_df = document_secrets(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas|Cartesian", plans_run(result_df))
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert any(row.n_live for row in rows_by_id.values())
    for doc in sample_rows(sample_dir, "documents"):
        row, spans = rows_by_id.pop(doc["doc_id"]), reference_spans(
            doc["text"], whole_matches=True
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in RULES_BY_KIND
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not rows_by_id


def test_reported_spans_are_full_matches_sorted_by_start_offset(spark, tmp_path):
    expected = {
        "😀 Token = 'a.b/c1'": "assign:2:17",
        f"secret={HEX}": "assign:0:47,hex:7:47",
        "AKIA" + "Z" * 16 + "TOKEN=a.b/c1": "access:0:25,assign:20:32",
        f"{HIGH_ENTROPY_TOKEN} passwd:a.b/c1": "owned:0:24,assign:25:38",
        "token=short": "",
    }
    create_test_df(spark, enumerate(expected)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = sorted(document_secrets(spark, str(tmp_path)).collect())
    assert [row.spans for row in actual] == list(expected.values())
    base_spans = [
        spans.removeprefix("owned:0:24,").encode() for spans in expected.values()
    ]
    assert [row.base_sha256 for row in actual] == [
        hashlib.sha256(encoded).hexdigest() for encoded in base_spans
    ]
