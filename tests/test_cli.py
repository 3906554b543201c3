"""The command line runs a job and writes its result."""

from tidemark.__main__ import job_names, main


def test_cli_lists_and_runs(spark, sf0001, workdir, capsys):
    assert main(["list"]) == 0
    assert "metric_query" in capsys.readouterr().out and "cohort_summary" in job_names()
    out = f"{workdir}/metric_query"
    assert main(["run", "metric_query", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_cli_passes_parameters(spark, sf0001, workdir):
    out = f"{workdir}/trend"
    assert main(["run", "metric_query", sf0001, "--output", out,
                 "--param", 'dims=["date_day", "channel"]',
                 "--param", 'date_range=["2024-12-01", "2024-12-31"]',
                 "--param", 'metric_names=["spend", "roas"]']) == 0
    df = spark.read.parquet(out)
    assert df.columns == ["date_day", "channel", "spend", "roas"]
    assert df.agg({"date_day": "min"}).first()[0].isoformat() >= "2024-12-01"


def test_comparison_presets(spark, sf0001):
    from tidemark import jobs
    a = jobs.metric_period_comparison(spark, sf0001, current=["2024-12-01", "2024-12-31"],
                                      comparison="wow").collect()
    b = jobs.metric_period_comparison(spark, sf0001, current=["2024-12-01", "2024-12-31"],
                                      previous=["2024-11-24", "2024-12-24"]).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
