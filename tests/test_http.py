from trafficlens.functions import http


def _requests(spark):
    # made-up requests; header values and bodies are invented for the test
    rows = [
        (1, "POST", "/login", "a=1&b=2&a=3&=x&flag", [("X-Forwarded-For", " 203.0.113.5 , 10.0.0.1"),
                                                     ("Authorization", "made-up-token")],
         "10.1.1.1", b'{"b": "body", "n": 5, "o": {"k": 1}}'),
        (2, "get", "/search", "q=%E2%9C%93&bad=%zz", [("x-real-ip", "198.51.100.2")], "10.1.1.2", b"\xff\xfe"),
        (3, "PUT", "/profile", None, [], "", None),
        (4, "POST", "/x", None, [("x-forwarded-for", "  ")], None, b"[1, 2]"),
    ]
    return spark.createDataFrame(rows, "id long, method string, endpoint string, query_params string, "
                                       "headers array<struct<name:string,value:string>>, peer_address string, body binary")


def test_request_parameters(spark):
    df = _requests(spark).select("id", http.request_parameters().alias("p"), http.body_bytes().alias("b")).toPandas()
    got = {r.id: (dict(r.p), r.b) for r in df.itertuples()}
    assert got[1][0] == {"a": "3", "b": "body", "flag": "", "n": "5", "o": '{"k":1}'}
    assert got[1][1] == len(b'{"b": "body", "n": 5, "o": {"k": 1}}')
    assert got[2][0] == {"q": "✓", "bad": "%zz"} and got[2][1] == 0
    assert got[3] == ({}, 0)
    assert got[4][0] == {} and got[4][1] == 6


def test_request_text_hides_secrets(spark):
    df = _requests(spark).select("id", http.request_text().alias("t")).toPandas().set_index("id")
    assert "made-up-token" not in df.loc[1, "t"]
    assert df.loc[1, "t"].startswith("METHOD:POST URL:/login QUERY:a=1&b=2&a=3&=x&flag HEADER:X-Forwarded-For=")
    assert df.loc[2, "t"] == "METHOD:get URL:/search QUERY:q=%E2%9C%93&bad=%zz HEADER:x-real-ip=198.51.100.2 BODY:binary_data_length=2"
    assert df.loc[3, "t"] == "METHOD:PUT URL:/profile"


def test_request_text_of_odd_headers(spark):
    df = spark.createDataFrame([("GET", None, "", [(None, "v"), ("COOKIE", "made-up"), ("a", None)], b"")],
                               "method string, endpoint string, query_params string, "
                               "headers array<struct<name:string,value:string>>, body binary")
    assert df.select(http.request_text()).first()[0] == "METHOD:GET URL: HEADER:=v HEADER:a="


def test_corpus_text_keeps_every_place(spark):
    df = spark.createDataFrame([("GET", "agent", "http://h/x HTTP/1.1")], "method string, user_agent string, url string")
    rest = [c for c in http.CORPUS_TEXT_COLUMNS if c not in df.columns]
    text = df.select("*", *[http.F.lit(None).cast("string").alias(c) for c in rest]).select(http.corpus_text()).first()[0]
    assert text == "GET agent" + " " * 13 + "http://h/x HTTP/1.1"


def test_tag_risk(spark):
    df = spark.createDataFrame([("SQL_INJECTION",), ("OTHER",), (None,)], "malicious_pattern string")
    got = [r[0] for r in df.select(http.tag_risk()).collect()]
    assert got == [0.95, 0.85, None]
