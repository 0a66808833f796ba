"""Test pattern-based and name-based secret detection. All credentials here are fake."""

from __future__ import annotations

import hashlib
import re

import pyarrow.parquet as pq
import pytest

from spendmill.llm import queries
from spendmill.llm.assignments import find_sensitive_literals
from spendmill.llm.secret_scan import find_secrets, name_sensitivity, redact_secrets
from tests.compare import rows_of
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    make_df,
    generate_text,
    sample_dir,
    make_arrow_table,
    with_extra_columns,
)

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
HEX = "0123456789abcdef01234567"


def find_secrets_by_regex(text: str) -> list[str]:
    patterns = [
        ("assign", SECRET_ASSIGNMENT_PATTERN, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    matches = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, pattern, min_length) in enumerate(patterns)
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_pattern_findings_match_regex_reference(spark, tmp_path, data):
    texts = [
        None,
        "",
        f"😀 é TOKEN\" : '{HEX}' {HEX[:-1]}g",
        "token=token secret=abcde api_key=x=password=abcdef ſecret=abcdef",
        f"AKIA{'A' * 15} xAKIA{'0' * 30} apikey=AKIA{'Z' * 16}",
    ]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, enumerate(texts)),
        tmp_path / "documents.parquet",
    )
    input_dir = sample_dir() if data == "sample" else str(tmp_path)
    input_rows = rows_of(
        pq.read_table(f"{input_dir}/documents.parquet"), "doc_id", "text"
    )
    findings = rows_of(queries.secret_findings(spark, input_dir))
    for row, (doc_id, text) in zip(findings, input_rows, strict=True):
        spans = find_secrets_by_regex(text or "")
        counts = [
            sum(s.startswith(kind) for s in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert row[:5] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert [
            s for s in row[5].split(",") if s and not s.startswith("named")
        ] == spans


def test_assignment_span_starts_at_keyword_but_only_value_is_redacted(spark, tmp_path):
    texts = [f'é token = "{HEX}"', f"{HEX}apikey=abcdef"]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, enumerate(texts)),
        tmp_path / "documents.parquet",
    )
    assert rows_of(
        queries.secret_findings(spark, str(tmp_path)), "doc_id", "spans"
    ) == [
        (0, "assign:2:35,hex:11:35"),
        (1, "hex:0:25,assign:24:37"),
    ]
    assert (
        redact_secrets(documents(spark, texts[:1])).first().text
        == 'é token = "[REDACTED]"'
    )


def test_detects_literals_that_propagate_to_sensitive_names(spark):
    cases = {
        'a = "n0t-real!"\nb = a\ndbPwd = b': ["n0t-real!"],
        "head = 'ab1'\ntail = 'cd2#'\nSIGNING_KEY = head + tail": ["ab1", "cd2#"],
        'x = "first-1"\nx = "second-2"\ncredentials = x': ["second-2"],
        "BASE=m4de#up\nexport DB_PASS=${BASE}": ["m4de#up"],
        '{"user": "someone", "clientCredential": "made up $1"}': ["made up $1"],
        "db:\n  passphrase: s0me~thing\n  port: 543210": ["s0me~thing"],
        'private_key: str = "ünreal-9"': ["ünreal-9"],
        "conf['auth'] => 'f4ke&f4ke'": ["f4ke&f4ke"],
        '#define MASTER_KEY "m4ster?"': ["m4ster?"],
        "<passphrase>xm1-value</passphrase>": ["xm1-value"],
        'connect(host="db-1.example", pwd="pl4in!")': ["pl4in!"],
        'password = "abcdef1"': ["abcdef1"],
        'title = "n0t-real!"\npwd = ask()': [],
        'pwd_file = "/etc/a1"\npublic_key = "abc123!"\nbypass = "abc123!"': [],
        'pwd = "<your pwd>"\nauth: required\nkey = "colour"\npwd = "a1"': [],
        "The key: patience. A pass: narrow and steep.": [],
    }
    for row in find_secrets(documents(spark, cases)).collect():
        assert [row.text[span.start : span.end] for span in row.secrets] == cases[
            row.text
        ]


def test_detects_secrets_in_calls_config_entries_blocks_and_connection_strings(spark):
    cases = {
        'client.setPassword("n0t-real!")': ["n0t-real!"],
        "define('DB_PASS', 'm4de#up');": ["m4de#up"],
        'x = os.getenv("SIGNING_KEY", "f4llback!")': ["f4llback!"],
        'a = "s0me~thing"\nprops.put("db.pwd", a)': ["s0me~thing"],
        '<add key="DbPwd" value="xm1-value"/>': ["xm1-value"],
        "- name: DB_PASS\n  value: f4ke#one\n- name: MODE\n  value: f4st#one": [
            "f4ke#one"
        ],
        "private_key: |\n  l1ne/one\n  l1ne/two\nport: 543210": [
            "l1ne/one\n  l1ne/two"
        ],
        "settings: |\n  pwd: inn3r#one": ["inn3r#one"],
        'pwd = (\n  "ab1"\n  "cd2#"\n)\n"other1!"': ["ab1", "cd2#"],
        'pwd = "ab1" +\n  "cd2#"': ["ab1", "cd2#"],
        'a = "ab1"\na += "cd2#"\npwd = a': ["ab1", "cd2#"],
        'dsn = "Server=é😀;Pwd=m4de#up;Port=543210"': ["m4de#up"],
        'user.setPassword(typed_in2)\nvault.get_secret("prod/db-1")': [],
        'select("password", "user_1!")\npwd = (see page-12)': [],
        'prompt = "Your pwd=" + other("ab1-cd2")': [],
    }
    for row in find_secrets(documents(spark, cases)).collect():
        assert [row.text[span.start : span.end] for span in row.secrets] == cases[
            row.text
        ]


@pytest.mark.parametrize(
    "piece", ["a=", "f(", "a=(", 'put("a",', "a=f(", "a='b=\"", "pwd: |\n "]
)
def test_detects_secret_after_long_run_of_unterminated_syntax(piece):
    text = piece * 50_000 + '(\n\npwd = "m4de-up"'
    assert list(find_sensitive_literals(text, name_sensitivity))[-1][4] == "m4de-up"


def test_keyword_argument_is_an_assignment_even_if_name_is_already_bound():
    text = 'pwd = ""\nset_options(pwd = "m4de-up")'
    assert [match[4] for match in find_sensitive_literals(text, name_sensitivity)] == [
        "m4de-up"
    ]


def test_reference_chains_report_each_literal_once():
    text = 'a = "m4de-up"\n' + "a = a + a\npwd = a\n" * 20_000
    assert [match[4] for match in find_sensitive_literals(text, name_sensitivity)] == [
        "m4de-up"
    ]


def test_redaction_merges_overlaps_removes_all_secrets_and_preserves_edge_case_rows(
    spark,
):
    long_text = generate_text(0, 300_000)
    cases = {
        None: None,
        "": "",
        "nothing: here": "nothing: here",
        f"\ufeff{HEX}\ufeff": "\ufeff[REDACTED]\ufeff",
        f'é😀 token = "x{HEX}!" and {HEX}': 'é😀 token = "[REDACTED]" and [REDACTED]',
        f"{long_text} secret=abcdef": f"{long_text} secret=[REDACTED]",
    }
    rows = [(None, text) for text in cases] * 2
    input_df = with_extra_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), "secrets", "spans", "lexed"
    )
    redacted = redact_secrets(input_df)
    expected = make_df(
        spark, DOCUMENTS_SCHEMA, [(None, text) for text in cases.values()] * 2
    )
    assert rows_of(redacted) == rows_of(
        with_extra_columns(expected, "secrets", "spans", "lexed")
    )
    assert (
        find_secrets(redacted).filter("size(secrets) > 0 OR spans != 'mine'").isEmpty()
    )
    assert redact_secrets(documents(spark, [])).isEmpty()
