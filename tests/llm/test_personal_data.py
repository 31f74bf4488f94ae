"""Tests for PII detection and masking, using reference regexes and hand-written cases. All PII is fictitious."""

import hashlib
import random
import re
from operator import itemgetter

from ontoloom.llm import queries
from ontoloom.llm.personal_data import find_pii, mask_personal_data
from tests.helpers import assert_same_rows, collect_dicts, read_rows, collect_tuples
from tests.llm.corpus import documents, odd_rows


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _passes_luhn_check(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(_extract_digits(match)) <= 19
        and _passes_luhn_check(_extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}


def _reference_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def _detect_pii_spans(spark, texts) -> list[list[dict]]:
    rows = collect_dicts(find_pii(documents(spark, enumerate(texts))))
    return [row["spans"] for row in sorted(rows, key=lambda row: row["doc_id"])]


def test_context_independent_pii_matches_reference_regexes(spark):
    parts = "a@b.c _d@e.f @ . .. - + +1 ( ) 0 00255 256 1.2.3 4 4111111111111111 378282246310005 555-0100 𠮷 é ٣".split()
    rng = random.Random(1)
    texts = [
        "".join(rng.choices([*parts, " ", " ", "\n"], k=rng.randrange(60)))
        for _ in range(1500)
    ]
    rows = [*enumerate(texts), *odd_rows()]
    actual = [
        (
            row["doc_id"],
            *(
                itemgetter("kind", "start", "end")(span)
                for span in row["spans"]
                if span["kind"] in _PII_RULES
            ),
        )
        for row in collect_dicts(find_pii(documents(spark, rows)))
    ]
    assert_same_rows(
        actual, [(doc_id, *_reference_pii_spans(text)) for doc_id, text in rows]
    )
    assert {span[0] for row in actual for span in row[1:]} == set(_PII_RULES)


def test_additional_pii_types_are_validated_by_checksum_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 or DE89370400440532013000": ["iban", "iban"],
        "pay GB83 WEST 1234 5698 7654 32": [],
        "it is 219-09-9999": ["social_security"],
        "order 219-09-9999": [],
        "ssn 666-09-9999": [],
        "social insurance 046 454 286": ["social_insurance"],
        "social insurance 046 454 287": [],
        "just 046 454 286": [],
        "Téléphone: (212) 555-0147": ["local_phone"],
        "hotel 212-555-0147": [],
        "born 1984-02-29": ["birth_date"],
        "printed 1984-02-29": [],
    }
    assert [
        [span["kind"] for span in spans] for spans in _detect_pii_spans(spark, cases)
    ] == list(cases.values())


def test_context_keyword_applies_across_adjacent_matches(spark):
    texts = [
        "phone 212-555-0147 or 212-555-0148",
        "212-555-0147, 212-555-0148 (fax)" + " " * 40 + "212-555-0149",
    ]
    assert sorted(
        collect_tuples(
            mask_personal_data(documents(spark, enumerate(texts))), "doc_id", "text"
        )
    ) == [
        (0, "phone [LOCAL_PHONE] or [LOCAL_PHONE]"),
        (1, "[LOCAL_PHONE], [LOCAL_PHONE] (fax)" + " " * 40 + "212-555-0149"),
    ]


def test_detects_ibans_regardless_of_trailing_text(spark):
    def compute_mod97(iban: str) -> int:
        return (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
        )

    def generate_iban() -> str:
        bban = "".join(rng.choices("0123456789AB", k=rng.randint(11, 28)))
        return " ".join(
            re.findall(".{1,4}", f"ES{98 - compute_mod97(f'ES00{bban}'):02d}{bban}")
        )

    def iter_longest_iban_spans(text: str):
        for prefix in re.finditer(r"\b[A-Z]{2}\d\d(?=( \w{4}){2}\b)", text):
            groups = re.match(
                r"(?:\w{4} ){0,8}\w{1,4}\b",
                re.sub("[a-z]", "-", text[prefix.start() :]),
            )[0].split()
            candidates = [
                "".join(groups[:count]) for count in range(1, len(groups) + 1)
            ]
            if valid_group_counts := [
                n
                for n, candidate in enumerate(candidates, 1)
                if 15 <= len(candidate) <= 34 and compute_mod97(candidate) == 1
            ]:
                yield prefix.start(), prefix.start() + len(
                    " ".join(groups[: valid_group_counts[-1]])
                )

    rng = random.Random(3)
    texts = ["ES91 2100 0418 4502 0005 1332 100 EUR"]
    texts += [
        " ".join(
            rng.choice([generate_iban(), "100", "2024", "EUR", "and"]) for _ in range(8)
        )
        for _ in range(200)
    ]
    actual = [
        [(span["start"], span["end"]) for span in row if span["kind"] == "iban"]
        for row in _detect_pii_spans(spark, texts)
    ]
    assert actual[0] == [(0, 29)] and actual == [
        list(iter_longest_iban_spans(text)) for text in texts
    ]
    assert all(len(spans) >= text.count("ES") for spans, text in zip(actual, texts))


def test_context_adjusts_score_without_dropping_ip_matches(spark):
    actual = _detect_pii_spans(
        spark,
        ["host 10.0.0.1", "10.0.0.1", "version 10.0.0.1", f"host{' ' * 50}10.0.0.1"],
    )
    assert [span["score"] for (span,) in actual] == [0.95, 0.6, 0.35, 0.6]


def test_long_inputs_and_many_matches_do_not_hang_or_overflow_stack(spark):
    texts = [
        "7" * 300_000,
        "1-" * 150_000,
        "a" * 300_000 + "@",
        "a@" + "b." * 100_000 + "c",
        "é a@b.c 12, " * 20_000,
    ]
    assert [len(spans) for spans in _detect_pii_spans(spark, texts)] == [
        0,
        0,
        0,
        1,
        20_000,
    ]
    assert collect_tuples(
        mask_personal_data(documents(spark, [(1, texts[-1])])), "text"
    ) == [("é [EMAIL] 12, " * 20_000,)]


def test_masking_replaces_only_pii_spans(spark):
    cases = {
        "﻿𠮷 a@b.c﻿𠮷 10.0.0.1": "﻿𠮷 [EMAIL]﻿𠮷 [IP]",
        "x@10.0.0.1.example.org!": "[EMAIL]!",
        "a@b.c_d@e.f": "[EMAIL][EMAIL]",
        "a@b.4111 1111 1111 1111 ok": "[EMAIL] ok",
    }
    input_df = documents(spark, [*enumerate(cases), *odd_rows()])
    masked_df = mask_personal_data(input_df)
    assert masked_df.columns == input_df.columns
    assert_same_rows(
        masked_df.select("doc_id", "text"), [*enumerate(cases.values()), *odd_rows()]
    )
    assert mask_personal_data(documents(spark, [])).isEmpty()


def test_sample_data_report_runs_without_python_udfs_or_shuffle(
    spark, data_root, capsys
):
    report_df = queries.personal_data_report(spark, str(data_root / "sf0.01"))
    expected = []
    for row in read_rows(data_root / "sf0.01", "documents"):
        spans = _reference_pii_spans(row["text"])
        digest = hashlib.sha256(
            ",".join("{}:{}:{}".format(*span) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                row["doc_id"],
                *([span[0] for span in spans].count(kind) for kind in _PII_RULES),
                digest,
            )
        )
    assert_same_rows(report_df.drop("spans"), expected)
    report_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
