"""Command-line job lookup."""

import pytest

from revscope import cli
from revscope.plans import reviewers
from revscope.streaming import reviews as streams


def test_find_job_by_name():
    assert cli.find_job("reviewer_report") is reviewers.reviewer_report
    assert cli.find_job("stream_review_dedup") is streams.stream_review_dedup


def test_unknown_or_helper_names_are_rejected():
    with pytest.raises(SystemExit):
        cli.find_job("no_such_job")
    with pytest.raises(SystemExit):
        cli.find_job("reviewer_profile_table")  # a helper taking a DataFrame, not a job


def test_job_list_covers_each_area():
    names = cli.job_names()
    for job in ("reviewer_report", "quality_report", "related_components", "title_vectors",
                "model_selection_report", "stream_ingest_reviews", "vote_split"):
        assert job in names
    assert len(names) == len(set(names))
