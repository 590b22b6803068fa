"""Labelled findings to learn from: keys and passwords in known formats, and what is often taken for them.

Every finding is made up from a checksum of its number and set between common
words of the corpus. The label comes from how a value was made, not from how
it looks, so a model has to find out by itself what tells the two apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What names, identifiers and placeholders are usually made of.
STOCK_WORDS = (
    "access", "account", "admin", "api", "app", "auth", "cache", "change", "client", "config", "customer", "data", "default", "demo", "dummy", "example",
    "field", "file", "here", "index", "insert", "item", "key", "list", "local", "name", "next", "node", "order", "page", "password", "placeholder",
    "primary", "product", "profile", "sample", "secret", "session", "state", "string", "table", "temp", "test", "token", "user", "value", "version", "your",
)
SECRET_NAMES = ("token", "api_key", "db_password", "client_secret", "accessToken", "auth_key", "pwd", "password")
KEY_PREFIXES = ("ghp_", "sk_live_", "glpat-", "xoxb-", "npm_")
FILLERS = ("xxxxxxxxxxxx", "************", "<secret>", "${PASSWORD}", "12345678", "none", "changeme", "changeme123", "string")
SOUNDS = ("b", "c", "ch", "d", "f", "g", "l", "m", "n", "nt", "p", "pr", "r", "s", "st", "t", "th", "v")
VOWELS = ("a", "e", "i", "o", "u")
DIGEST_NAMES = ("commit", "revision", "sha1", "checksum", "md5", "etag", "digest")
KEY_OF_DATA = ("cache key", "primary key", "sort key", "page token", "foreign key", "partition key")


def _digits(salt: str) -> Column:
    """128 hexadecimal digits that depend on the finding's number."""
    return F.sha2(F.concat_ws("/", F.lit(salt), F.col("id")), 512)


def _mixed(salt: str, length: int) -> Column:
    return F.substring(F.translate(F.base64(F.unhex(_digits(salt))), "+/=\r\n", "xY7"), 1, length)


def _pick(salt: str, options: tuple[str, ...]) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in options]), (F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(len(options))) + 1).cast("int"))


def _half(salt: str) -> Column:
    """True for half of the findings, whatever their kind."""
    return F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(2)) == 0


def _phrase(salt: str) -> Column:
    """Stock words and perhaps a number, joined as in identifiers."""
    mark = _pick(f"{salt}-mark", ("_", "-", "_", "."))
    number = F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(1000)).cast("string")
    return F.concat(_pick(f"{salt}-1", STOCK_WORDS), mark, _pick(f"{salt}-2", STOCK_WORDS), mark, _pick(f"{salt}-3", (*STOCK_WORDS[:8], "v")), F.when(_half(f"{salt}-number"), number).otherwise(""))


def kinds() -> dict[str, tuple[int, Column, Column]]:
    """For each kind of finding: its label, the text before the value, and the value."""
    named = F.concat(_pick("name", SECRET_NAMES), _pick("sign", (" = ", "=", ": ")))
    password = F.concat(_mixed("start", 5), _pick("mark", ("!", "#", "%", "$", "?")), _mixed("end", 5))
    uuid = F.regexp_replace(F.substring(_digits("uuid"), 1, 32), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    spoken = F.concat(*[_pick(f"{part}-{i}", letters) for i in range(18) for part, letters in (("sound", SOUNDS), ("vowel", VOWELS))])
    nothing = F.lit("")
    return {
        "hex key": (1, named, F.substring(_digits("hex"), 1, 40)),
        "mixed key": (1, named, _mixed("mixed", 32)),
        "password": (1, named, password),
        "cloud key": (1, nothing, F.concat(F.lit("AKIA"), F.upper(_mixed("cloud", 16)))),
        "prefixed key": (1, nothing, F.concat(_pick("prefix", KEY_PREFIXES), _mixed("prefixed", 36))),
        "bearer token": (1, F.lit("Authorization: Bearer "), _mixed("bearer", 60)),
        "bare token": (1, nothing, _mixed("bare", 40)),
        "placeholder": (0, named, _phrase("placeholder")),
        "filler": (0, named, _pick("filler", FILLERS)),
        "key of data": (0, F.concat(_pick("data", KEY_OF_DATA), F.lit(": ")), _phrase("data")),
        "digest": (0, F.concat(_pick("digest", DIGEST_NAMES), _pick("between", (" ", ": ", "="))), F.substring(_digits("sum"), 1, 40)),
        "uuid": (0, _pick("uuid-name", ("", "id=", "request ")), uuid),
        "number": (0, _pick("number-name", ("", "order ", "no. ")), F.translate(F.substring(_digits("number"), 1, 20), "abcdef", "012345")),
        "path": (0, nothing, F.concat(F.lit("https://www.example.com/"), _phrase("folder"), F.lit("/"), _phrase("file"))),
        "long word": (0, nothing, F.concat(*[_pick(f"long-{i}", STOCK_WORDS) for i in range(4)])),
        # Words that no dictionary of the corpus has, but that can be spoken.
        "rare word": (0, nothing, F.substr(spoken, F.lit(1), (F.pmod(F.xxhash64(F.lit("spoken"), "id"), F.lit(20)) + 16).cast("int"))),
        "long name": (0, nothing, F.concat(F.lit("get"), *[F.initcap(_pick(f"part-{i}", STOCK_WORDS)) for i in range(4)])),
    }


def made_up_findings(words: DataFrame, rows: int, leave_out: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` short texts with one finding each, as ``doc_id, text, kind, value, label``.

    ``words`` is a short table with the corpus's common words in column ``word``.
    """
    chosen = {kind: x for kind, x in kinds().items() if kind not in leave_out}
    made = F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(float(label)).alias("label"), before.alias("before"), value.alias("value")) for kind, (label, before, value) in chosen.items()])
    found = words.sparkSession.range(rows).select("id", F.element_at(made, (F.col("id") % len(chosen) + 1).cast("int")).alias("x"))
    # One row, as short as the table.
    found = found.join(F.broadcast(words.agg(F.sort_array(F.collect_list("word")).alias("words"))))
    beside = lambda salt: F.coalesce(F.get("words", F.pmod(F.xxhash64(F.lit(salt), "id"), F.greatest(F.size("words"), F.lit(1)))), F.lit("and"))
    quote = F.when(_half("quote") & F.col("x.before").rlike("[=:] ?$"), '"').otherwise("")
    text = F.concat_ws(" ", beside("a"), beside("b"), F.concat("x.before", quote, "x.value", quote), beside("c"))
    return found.select(F.col("id").alias("doc_id"), text.alias("text"), "x.kind", "x.value", "x.label")
