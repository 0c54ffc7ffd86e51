"""Column expressions over single requests: client address, parameters,
model input text, endpoint filters and source tags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from trafficlens.functions.columns import col

# Endpoint prefixes that are documentation or health checks, not traffic.
SKIPPED_PREFIXES = ("/health", "/docs", "/redoc", "/openapi.json")

# Header names whose values never enter model input text.
SECRET_HEADERS = ("authorization", "cookie", "x-api-key")

# Methods whose body is read.
BODY_METHODS = ("POST", "PUT", "PATCH")

# Fixed risk per source attack tag; any other tag gets DEFAULT_TAG_RISK.
TAG_RISK = {"SQL_INJECTION": 0.95, "XSS_ATTACK": 0.92, "BRUTE_FORCE": 0.90, "DDOS_BURST": 0.88,
            "PATH_TRAVERSAL": 0.87}
DEFAULT_TAG_RISK = 0.85


def strip_ws(c) -> Column:
    """Trim leading and trailing white space of any kind."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def header_value(headers, name: str) -> Column:
    """Value of the first header called ``name`` (case-insensitive)."""
    hit = F.filter(col(headers), lambda h: F.lower(h["name"]) == name.lower())
    return F.try_element_at(hit, F.lit(1))["value"]


def client_ip(headers="headers", peer="peer_address", default: str = "unknown") -> Column:
    """Struct (client_ip, source): first X-Forwarded-For entry, else
    X-Real-IP, else the socket peer, else ``default``."""
    fwd = strip_ws(F.substring_index(header_value(headers, "x-forwarded-for"), ",", 1))
    real = strip_ws(header_value(headers, "x-real-ip"))
    p = col(peer)
    return (F.when(F.coalesce(fwd != "", F.lit(False)), F.struct(fwd.alias("client_ip"), F.lit("forwarded").alias("source")))
            .when(F.coalesce(real != "", F.lit(False)), F.struct(real.alias("client_ip"), F.lit("real_ip").alias("source")))
            .when(F.coalesce(p != "", F.lit(False)), F.struct(p.alias("client_ip"), F.lit("peer").alias("source")))
            .otherwise(F.struct(F.lit(default).alias("client_ip"), F.lit("default").alias("source"))))


def _decode(c: Column) -> Column:
    return F.coalesce(F.try_url_decode(c), c)


def _last_wins(entries: Column) -> Column:
    """Keep only the last entry of each key, then build a map.

    Entries are numbered, sorted by (key, number), and an entry is kept when
    the next sorted entry has another key: O(k log k) per row.
    """
    numbered = F.transform(entries, lambda e, i: F.struct(e["k"].alias("k"), i.alias("i"), e["v"].alias("v")))
    ordered = F.array_sort(numbered)
    n = F.size(ordered)
    kept = F.filter(ordered, lambda e, j: (j == n - 1) | (F.element_at(ordered, j + 2)["k"] != e["k"]))
    return F.map_from_entries(F.transform(kept, lambda e: F.struct(e["k"], e["v"])))


def query_pairs(query) -> Column:
    """Array of (k, v) from a query string: split on '&', each at its first
    '=', URL-decoded (a bad escape is kept as stored), empty names dropped."""
    parts = F.split(F.coalesce(col(query), F.lit("")), "&")
    pairs = F.transform(parts, lambda p: F.struct(
        _decode(F.when(F.instr(p, "=") > 0, F.substring_index(p, "=", 1)).otherwise(p)).alias("k"),
        F.when(F.instr(p, "=") > 0, _decode(F.substr(p, F.instr(p, "=") + 1))).otherwise(F.lit("")).alias("v")))
    return F.filter(pairs, lambda e: e["k"] != "")


def body_text(body="body") -> Column:
    """Body decoded as UTF-8, or NULL when it is not valid UTF-8."""
    b = col(body)
    return F.when(F.is_valid_utf8(b), F.decode(b, "UTF-8"))


def body_pairs(method="method", body="body") -> Column:
    """Top-level keys of a JSON-object body (POST, PUT, PATCH only) with
    their values as text."""
    readable = F.upper(col(method)).isin(*BODY_METHODS)
    parsed = F.from_json(body_text(body), "map<string,string>")
    as_map = F.when(readable, parsed)
    entries = F.map_entries(F.coalesce(as_map, F.create_map().cast("map<string,string>")))
    return F.transform(entries, lambda e: F.struct(e["key"].alias("k"), F.coalesce(e["value"], F.lit("null")).alias("v")))


def request_parameters(query="query_params", method="method", body="body") -> Column:
    """Parameter map: query pairs merged with JSON body keys (body wins)."""
    return _last_wins(F.concat(query_pairs(query), body_pairs(method, body)))


def body_bytes(method="method", body="body") -> Column:
    readable = F.upper(col(method)).isin(*BODY_METHODS)
    return F.when(readable, F.coalesce(F.octet_length(col(body)), F.lit(0))).otherwise(F.lit(0)).cast("long")


def request_text(method="method", endpoint="endpoint", query="query_params", headers="headers",
                 body="body", secret_headers: Sequence[str] = SECRET_HEADERS) -> Column:
    """Model input text: METHOD:, URL:, QUERY:, one HEADER:name=value per
    header without secrets, and BODY: (UTF-8 text, else how many bytes it
    has).  An absent or empty query or body leaves its part out."""
    secrets = [s.lower() for s in secret_headers]
    named = F.transform(F.coalesce(col(headers), F.array().cast("array<struct<name:string,value:string>>")),
                        lambda h: F.struct(F.coalesce(h["name"], F.lit("")).alias("name"),
                                           F.coalesce(h["value"], F.lit("")).alias("value")))
    header_parts = F.transform(F.filter(named, lambda h: ~F.lower(h["name"]).isin(*secrets)),
                               lambda h: F.concat(F.lit("HEADER:"), h["name"], F.lit("="), h["value"]))
    size = F.octet_length(col(body))
    shown = F.coalesce(body_text(body), F.concat(F.lit("binary_data_length="), size.cast("string")))
    parts = F.concat(
        F.array(F.concat(F.lit("METHOD:"), F.coalesce(col(method), F.lit(""))),
                F.concat(F.lit("URL:"), F.coalesce(col(endpoint), F.lit(""))),
                F.when(col(query) != "", F.concat(F.lit("QUERY:"), col(query)))),
        header_parts, F.array(F.when(size > 0, F.concat(F.lit("BODY:"), shown))))
    return F.array_join(F.array_compact(parts), " ")


# Corpus columns joined, in this order, into the training-form text.
CORPUS_TEXT_COLUMNS = ("method", "user_agent", "pragma", "cache_control", "accept", "accept_encoding",
                       "accept_charset", "language", "host", "cookie", "content_type", "connection", "lenght",
                       "content", "url")


def corpus_text(columns: Sequence[str] = CORPUS_TEXT_COLUMNS) -> Column:
    """Corpus values joined by one space each, NULL as empty text."""
    return F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in columns])


def logged_corpus_text() -> Column:
    """A logged request in the form of ``corpus_text``: method, header
    values, body and request line in the corpus columns' order, so that models
    fitted on the corpus see the same kind of text."""
    headers = F.coalesce(F.col("headers"), F.array().cast("array<struct<name:string,value:string>>"))

    def header(name: str) -> Column:
        return F.try_element_at(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(1))["value"]

    host = header("host")
    query = F.when(F.length("query_params") > 0, F.concat(F.lit("?"), F.regexp_replace("query_params", r"^\?", "")))
    url = F.concat(F.lit("http://"), F.coalesce(host, F.lit("")), F.coalesce(F.trim("endpoint"), F.lit("")),
                   F.coalesce(query, F.lit("")), F.lit(" HTTP/1.1"))
    length = F.when(F.col("body").isNotNull(), F.concat(F.lit("Content-Length: "), F.octet_length("body").cast("string")))
    values = {"method": F.upper("method"), "url": url, "content": body_text("body"),
              "user_agent": F.coalesce("user_agent", header("user-agent")), "host": host,
              "language": header("accept-language"), "lenght": length}
    return F.concat_ws(" ", *[F.coalesce(values.get(c, header(c.replace("_", "-"))), F.lit("")) for c in CORPUS_TEXT_COLUMNS])


def is_not_skipped(endpoint="endpoint", prefixes: Sequence[str] = SKIPPED_PREFIXES) -> Column:
    e = col(endpoint)
    skipped = F.lit(False)
    for p in prefixes:
        skipped = skipped | e.startswith(p)
    return e.isNotNull() & ~skipped


def tag_risk(tag="malicious_pattern") -> Column:
    t = col(tag)
    expr = F.lit(DEFAULT_TAG_RISK)
    for name, risk in TAG_RISK.items():
        expr = F.when(t == name, F.lit(risk)).otherwise(expr)
    return F.when(t.isNotNull(), expr)
