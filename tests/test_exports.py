"""CSV exports: trimmed headers, byte-order mark, quoted commas, empty fields, line numbers."""


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_landed_json_extracts_read_with_declared_schema(spark, sf0001, workdir):
    from tidemark.plans import landing
    from tidemark.sources.tables import read_landed, read_table
    for name, land in (("social_ad_insights", landing.land_social_ad_insights),
                       ("posts", landing.land_posts), ("web_traffic", landing.land_web_traffic)):
        raw = read_table(spark, sf0001, name)
        raw.write.json(f"{workdir}/{name}.json")
        again = read_landed(spark, f"{workdir}/{name}.json", name, "json")
        assert again.schema == raw.schema
        a, b = land(raw), land(again)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
