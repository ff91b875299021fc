"""SQL templates: binding strings, placeholders, one-pass rendering, validation."""

import pytest

from martforge.sources import templates


@pytest.mark.parametrize(
    "text, expected",
    [
        (None, {}),
        ("", {}),
        ("   ", {}),
        ("_", {}),
        ("source:fx_rates;;", {"source": "fx_rates"}),
        ("a:1;a:2", {"a": "2"}),
        ("since:2026-10-01 00:00:00", {"since": "2026-10-01 00:00:00"}),
        (" source : x ; d:1 ", {" source ": " x ", " d": "1 "}),
        ("_:_", {"_": "_"}),
    ],
)
def test_parse_mapping(text, expected):
    assert templates.parse_mapping(text) == expected


def test_malformed_mapping():
    with pytest.raises(templates.TemplateError) as e:
        templates.parse_mapping("source=dm.transactions")
    assert e.value.kind == "malformed_mapping"


def test_render_is_one_pass_and_strict():
    # Inserted text is never scanned again.
    assert templates.render("'${a}' '${b}'", "a:${b};b:final") == "'${b}' 'final'"
    with pytest.raises(templates.TemplateError) as e:
        templates.render("${a} ${A}", "a:1")
    assert e.value.kind == "unbound_placeholder"
    body = "-- café\r\nSELECT * FROM ${t}\n"
    assert templates.render(body, {"t": "x"}) == "-- café\r\nSELECT * FROM x\n"


def test_validate_rejects_commands_and_unknown_names(spark):
    spark.range(3).createOrReplaceTempView("tiny")
    templates.validate(spark, "-- comment\nSELECT id FROM tiny;")
    templates.validate(spark, "WITH a AS (SELECT id FROM tiny) SELECT * FROM a")
    for bad in ("DROP TABLE tiny", "SELECT nope FROM tiny", "SELECT * FROM no_such_table", "SELEC 1"):
        with pytest.raises(templates.InvalidQuery):
            templates.validate(spark, bad)
    assert spark.catalog.tableExists("tiny")


def test_run_template_with_parameters(spark):
    spark.range(10).createOrReplaceTempView("tiny")
    df = templates.run_template(spark, "SELECT count(*) AS n FROM ${t} WHERE id >= :lo", "t:tiny", {"lo": 7})
    assert df.first()["n"] == 3


def _files(spark):
    # Made-up stored SQL files for the test, including odd binding strings.
    rows = [
        ("p1", "SELECT * FROM ${source} WHERE d = '${day}'", "source:t;day:2026-01-01;day:2026-02-02"),
        ("p2", "SELECT '${a}', '${b}'", "a:${b};b:x"),
        ("p3", "SELECT ${x}", None),
        ("p4", "SELECT 1", "_"),
        ("p5", "SELECT ${k}", "k=v"),
        ("p6", "SELECT ${k} -- ${k}", " k:v;k:w:z"),
        ("p7", "SELECT 1", "a:1;;  ;"),
    ]
    return spark.createDataFrame(rows, "path string, body string, mapping string")


def test_bulk_functions_match_driver_rules(spark):
    files = _files(spark)
    rendered = {r["path"]: (r["rendered"], r["error"]) for r in templates.render_all(files).collect()}
    binds = {(r["path"], r["key"]): r["value"] for r in templates.mapping_bindings(files).collect()}
    audit = {(r["path"], r["name"]): (r["occurrences"], r["bound"]) for r in templates.placeholder_audit(files).collect()}
    for path, body, mapping in [tuple(r) for r in files.collect()]:
        try:
            m = templates.parse_mapping(mapping)
            for k, v in m.items():
                assert binds[(path, k)] == v
            assert len([k for k in binds if k[0] == path]) == len(m)
        except templates.TemplateError:
            assert not [k for k in binds if k[0] == path]
            m = None
        try:
            expected = (templates.render(body, mapping), None)
        except templates.TemplateError as e:
            expected = (None, e.kind)
        assert rendered[path] == expected, path
        names = templates.placeholders(body)
        for n in set(names):
            assert audit[(path, n)] == (names.count(n), m is not None and n in m)


def test_validation_reasons(spark):
    spark.range(3).createOrReplaceTempView("tiny")
    cases = {
        "DROP TABLE tiny": "not_a_query",
        "SELECT nope FROM tiny": "unknown_column",
        "SELECT * FROM no_such_table": "unknown_table",
        "SELECT 1 + FROM tiny WHERE": "syntax_error",
    }
    for sql, reason in cases.items():
        with pytest.raises(templates.InvalidQuery) as e:
            templates.validate(spark, sql)
        assert e.value.reason == reason, sql
