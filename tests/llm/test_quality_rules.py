from random import Random

import pytest

from orderloom.llm import queries
from orderloom.llm.quality_rules import Rule, apply_quality_rules
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, words
from tests.support import collect_sorted_rows, run_sql, sql_path

BASE_COUNTS_SQL_PATH = sql_path(queries.quality_rule_verdicts).with_name(
    "base_quality_counts.sql"
)


def assert_counts_match_sql(spark, data_dir):
    expected = run_sql(data_dir, BASE_COUNTS_SQL_PATH.read_text())
    verdicts_df = queries.quality_rule_verdicts(spark, data_dir)
    assert collect_sorted_rows(
        verdicts_df, *expected.column_names
    ) == collect_sorted_rows(expected)
    assert verdicts_df.filter("kept AND base_failed").isEmpty()


def test_counts_match_sql_on_sample_data(spark, sample_dir):
    assert_counts_match_sql(spark, sample_dir)


def test_counts_match_sql_on_edge_case_texts(spark, tmp_path):
    rng, fragments = Random(0), [*"ab🙂#<\n\n\r\t\v\xa0   ", "a b ", "A"]
    texts = [None, *("".join(rng.choices(fragments, k=size)) for size in range(400))]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert_counts_match_sql(spark, tmp_path)


def test_each_rule_flags_only_its_own_violation(spark):
    lines = [generate_text(n, 12) for n in range(10)]
    text_by_rule = {
        "": generate_text(0, 50),
        "n_words": generate_text(0, 49),
        "repeat_word_share": f"{generate_text(0, 40)} " * 2,
        "mean_word_length": " ".join(word * (len(word) // 3) for word in words(0, 90))
        + "x" * 200,
        "symbols_per_word": generate_text(0, 90) + "#" * 10,
        "stop_word_share": " ".join(word for word in words(0, 90) if len(word) > 3),
        "capital_share": f"{generate_text(0, 60)} {generate_text(1, 60).upper()}",
        "dup_line_share": "\nagain\n".join(lines),
        "bullet_line_share": "\n".join(f"• {line}" for line in lines),
        "ellipsis_line_share": "… \n".join(lines),
    }
    docs = documents(spark, text_by_rule.values())
    verdicts = collect_sorted_rows(
        apply_quality_rules(docs), "doc_id", "failed", "kept"
    )
    assert [(",".join(failed), kept) for _, failed, kept in verdicts] == [
        (rule, not rule) for rule in text_by_rule
    ]


def test_custom_rules_override_defaults(spark):
    docs = documents(spark, ["a b", "a b c", "a b c d"])
    assert apply_quality_rules(docs, []).filter("kept").count() == 3
    valid_df = apply_quality_rules(
        docs, [Rule("n_words", at_least=3, at_most=3)]
    ).filter("kept")
    assert collect_sorted_rows(valid_df, "doc_id") == [(1,)]
    with pytest.raises(ValueError, match="beauty is not one of"):
        Rule("beauty")


def test_evaluates_edge_case_rows_independently_in_single_pass(spark, capsys):
    verdicts_df = apply_quality_rules(documents(spark, EDGE_CASE_ROWS, clashing=True))
    assert verdicts_df.count() == len(EDGE_CASE_ROWS)
    valid_df = verdicts_df.filter("kept").select("doc_id", "counts.n_words")
    assert collect_sorted_rows(valid_df) == [(2**62, 120_000)]
    valid_df.select("*").explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("sort_array") == 1
        and "Python" not in plan
        and "hashpart" not in plan
    )
