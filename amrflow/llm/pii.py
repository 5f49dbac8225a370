"""Personal data and secrets replaced by surrogates of the same kind.

Detected entities are e-mail and IP addresses, phone, payment card, bank account
and US social security numbers, access keys, passwords and tokens, and names that
follow a form of address, with every other mention of their parts in the same text.
Ordinary numbers stay: a card number needs a usual grouping, an issuer's prefix and
a valid check digit, a phone number a plus, brackets, a label or the American form.
Every different entity gets one keyed surrogate for the whole corpus, whatever
way it is written, and no two entities share one; so texts still tell who is
the same and who is not.  Surrogates keep the kind and format: card numbers
stay valid, names keep gender and script, phone numbers their punctuation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amrflow.session import ensure_checkpoint_dir

# What precedes a name, and the gender it tells.
TITLES = {
    "f": ["Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Señora", "Sra", "Signora", "госпожа", "г-жа"],
    "m": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Signor", "господин", "г-н"],
    "n": ["Dr", "Prof", "Doctor", "Professor", "доктор", "профессор"],  # tells none
}
# Surrogate names by script and gender: given names, and endings of family names.
GIVEN = {
    "latin_f": ["Anna", "Clara", "Elena", "Irene", "Julia", "Laura", "Maria", "Nora", "Sofia", "Vera"],
    "latin_m": ["Adam", "David", "Felix", "Hugo", "Leon", "Martin", "Oscar", "Paul", "Simon", "Victor"],
    "latin_n": ["Alex", "Charlie", "Jamie", "Kim", "Lee", "Morgan", "Noel", "Robin", "Sam", "Taylor"],
    "cyrillic_f": ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья", "Юлия"],
    "cyrillic_m": ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Иван", "Макар", "Олег", "Павел", "Юрий"],
    "cyrillic_n": ["Валя", "Женя", "Мика", "Ники", "Паша", "Саша", "Слава", "Тоша", "Шура", "Яся"],
}
ENDING = {"latin_f": "er", "latin_m": "er", "latin_n": "er", "cyrillic_f": "ова", "cyrillic_m": "ов", "cyrillic_n": "енко"}
SYLLABLES = {
    "latin": ["ba", "de", "fi", "go", "ka", "le", "mi", "no", "pa", "re", "si", "to", "va", "we", "zi", "lu"],
    "cyrillic": ["ба", "де", "фи", "го", "ка", "ле", "ми", "но", "па", "ре", "си", "то", "ва", "ве", "зи", "лу"],
}

_NAME = r"\p{Lu}[\p{L}'’-]{1,40}"
_LABEL = r"(?i:password|passwd|secret|token|api[ _-]?key)[\"']?"
# What precedes a secret: a quote or an equals sign, or else anything that separates it from its label.
_OPENED = rf"{_LABEL}(?:=| {{0,3}}[=:] {{0,3}}[\"'])"
_LABELLED = rf"{_LABEL} {{0,3}}[=:] ?"
# The first that matches at a place counts; a secret may look like one of the others in part.
PATTERNS = {
    # without a quote or a close equals sign a secret needs a digit, as other words may follow such a label
    "secret": rf"(?<=[=:\"' ])(?:(?<=[=\"'])(?<={_OPENED})|(?<=[=:]|[=:] )(?<={_LABELLED})(?=[^\s\"'\d]*+\d))"
              r"(?=[^\s\"']{5}[.,;:!?)]*+[^\s\"'.,;:!?)])(?:[.,;:!?)]*+[^\s\"'.,;:!?)]++)++",
    "email": r"(?<![\w.+-])[\w.+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "ip": r"(?=\d)(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)",
    # global, private and link-local addresses, with all eight groups or a gap
    "ip6": r"(?=[23fF])(?<![\w:.])(?:[23]\p{XDigit}{3}|[fF][c-eC-E]\p{XDigit}{2})(?=[\p{XDigit}:]*::|(?::\p{XDigit}{1,4}){7}(?![\w:]))"
           r"(?::\p{XDigit}{0,4}){1,7}(?<!(?<!:):)(?![\w:])",
    "ssn": r"(?=\d)(?<![\w+.-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])",
    "iban": r"(?=[A-Z]{2}\d\d)(?<!\w)[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?(?=[A-Z]{0,3}\d)[A-Z\d]{4}){1,6}(?: ?(?=[A-Z]{0,2}\d)[A-Z\d]{1,3})?(?!\w)",
    # a run of numbers, in which ``CARDS`` are looked for
    "card": r"(?=\d)(?<![\w+.-])(?=\d++(?!\w|\.\d))\d(?:\d|[ -](?=\d++(?!\w|\.\d))\d){12,}+",
    "phone": r"(?=[\d+(])(?<![\w+.-])(?:(?:(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?|\+\d{1,3}[ .-]?\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}"
             r"|[2-9]\d\d(?<gap>[ .-])[2-9]\d\d\k<gap>\d{4})(?![\w]|[.-]\d)"
             r"|(?=\+)(?<![\w+.-])\+\d(?:(?:[ .-]|\)[ .-]?|[ .-]?\()?\d){7,14}(?![\w]|[.-]\d)"
             r"|(?=[\d(])(?<=[ .:])(?<=(?i:phone|tel|mobile|fax|call)[.:]{0,2} {0,2})(?!(?:19|20)\d\d[ .-]\d)"
             r"\(?\d(?:\)?[ .-]?\d){7,14}(?![\w]|[.-]\d)",
    "access_key": r"(?=A[KS]IA)(?<!\w)A[KS]IA[A-Z0-9]{16}(?!\w)",
}
_TITLE = "|".join(t for k in TITLES for t in TITLES[k])
# A form of address with a family name, or a given name and a family name.
NAMED = rf"(?=\p{{L}})(?<!\w)(?:{_TITLE})\.? {_NAME}(?: {_NAME})?"
# Payment cards by their issuers' prefixes, with their digits in the usual groups or in one.
CARDS = [r"(?=4|5|2[2-7]|35|6)\d{4}([ -]?)\d{4}\2\d{4}\2\d{4}", r"3[47]\d\d([ -]?)\d{6}\2\d{5}", r"3[0689]\d\d([ -]?)\d{6}\2\d{4}",
         r"4\d{12}(?:\d{6})?", r"6\d{16,18}"]
# What a text with entities always has; most texts don't, and need no closer look.
HINT = rf"[\d@]|::|A[KS]IA|{_LABEL} {{0,3}}[=:]|(?:{_TITLE})\.? \p{{Lu}}"
ENTITY = "|".join(f"(?:{p})" for p in PATTERNS.values())


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _luhn(digits: Column) -> Column:
    """Luhn sum of a string of digits, the last one counted once."""
    d = F.transform(F.split(F.reverse(digits), "(?<=.)(?=.)"), lambda c, i: (
        c.try_cast("int") * (1 + i % 2) - F.when((i % 2 == 1) & (c.try_cast("int") > 4), 9).otherwise(0)))
    return F.aggregate(d, F.lit(0), lambda a, b: a + b)


def _mod97(account: Column) -> Column:
    """Remainder by 97 of letters and digits, where A counts as 10 and Z as 35; 1 for a valid account number."""
    values = F.transform(F.split(account, "(?<=.)(?=.)"), lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1)
    return F.aggregate(values, F.lit(0), lambda a, v: (a * F.when(v > 9, 100).otherwise(10) + v) % 97)


def _valid_account(entity: Column) -> Column:
    account = F.replace(entity, F.lit(" "), F.lit(""))
    return _mod97(F.concat(F.substr(account, F.lit(5)), F.substring(account, 1, 4))) == 1


def kind_of(entity: Column) -> Column:
    """What a detected entity is: a name in ``PATTERNS``, or "name"."""
    digits = _digits(entity)
    return (F.when(entity.contains("@") & entity.rlike(r"^[\w.+-]+@[A-Za-z0-9.-]+$"), "email")
            .when(entity.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "ip")
            .when(entity.rlike(r"^\p{XDigit}{4}:[\p{XDigit}:]+$"), "ip6")
            .when(entity.rlike(r"^\d{3}-\d\d-\d{4}$"), "ssn")
            .when(entity.rlike(rf"^{PATTERNS['iban']}$") & _valid_account(entity), "iban")
            .when(entity.rlike(r"^\d[\d -]{11,}\d$") & F.length(digits).between(13, 19) & (_luhn(digits) % 10 == 0), "card")
            .when(entity.rlike(r"^[+(\d][\d ().-]+\d$") & F.length(digits).between(8, 15), "phone")
            .when(entity.rlike(r"^A[KS]IA[A-Z0-9]{16}$"), "access_key")
            .when(entity.rlike(rf"^{_NAME}$"), "name")
            .otherwise("secret"))


def _cut(text: Column, pattern: Column) -> Column:
    """``text`` in pieces, of which every second one matches ``pattern``; the first and last don't."""
    def cut(m: Column) -> Column:
        return F.flatten(F.zip_with(F.split(text, m, -1), F.regexp_extract_all(text, m, F.lit(0)), lambda a, b: F.when(
            b.isNull(), F.array(a)).otherwise(F.array(a, b))))

    return F.transform(F.array(pattern), cut)[0]  # works out the pattern once


def _cut_rest(pieces: Column, cut: Callable[[Column], Column]) -> Column:
    """``pieces`` of a text with those between the matches cut further."""
    return F.flatten(F.transform(pieces, lambda p, i: F.when(i % 2 == 1, F.array(p)).otherwise(cut(p))))


def _valid_cards(text: Column) -> Column:
    """Pattern of the valid card numbers in a run of numbers; evenly spaced numbers are none."""
    starting = F.concat(*(F.regexp_extract_all(text, F.lit(rf"(?<!\d)(?=({g})(?!\d))"), F.lit(1)) for g in CARDS))

    def even(card: Column) -> Column:
        part = F.transform(F.split(card, "[ -]"), lambda g: g.try_cast("long"))
        return (F.size(part) == 4) & (part[1] - part[0] == part[2] - part[1]) & (part[2] - part[1] == part[3] - part[2])

    valid = F.filter(starting, lambda c: (_luhn(_digits(c)) % 10 == 0) & ~F.coalesce(even(c), F.lit(False)))
    return F.when(F.size(valid) > 0, F.concat(F.lit(r"(?<!\d)(?:"), F.array_join(valid, "|"), F.lit(r")(?!\d)"))).otherwise("(?!)")


def _name_words(named: Column) -> Column:
    """The names in a match of ``NAMED``, without the ending of a genitive."""
    return F.transform(F.slice(F.split(named, " "), 2, 2), lambda w: F.regexp_replace(w, "(?:['’]s?|-)$", ""))


def _pieces(text: Column, named: Column) -> Column:
    """``text`` in pieces, of which every second one is an entity or empty; ``named`` has its matches of ``NAMED``."""
    def numbers(run: Column) -> Column:
        return _cut_rest(_cut(run, _valid_cards(run)), lambda p: _cut(p, F.lit(f"{PATTERNS['ssn']}|{PATTERNS['phone']}")))

    def checked(p: Column, before: Column) -> Column:
        secret = before.rlike(rf"(?:{_OPENED}|{_LABELLED})$") & ~p.contains(" ")
        return (F.when(p.rlike(rf"^{PATTERNS['card']}$") & ~secret, F.concat(none, numbers(p), none))
                .when(p.rlike(rf"^{PATTERNS['iban']}$") & ~secret & ~_valid_account(p), F.concat(none, F.array(p), none))
                .otherwise(F.array(p)))

    none = F.array(F.lit(""))
    # longer names come before those they start with
    names = F.array_join(F.sort_array(F.array_distinct(F.flatten(F.transform(named, _name_words))), False), "|")
    mention = F.concat(F.lit(r"(?<![\p{L}\d_])(?:"), names, F.lit(r")(?![\p{L}\d_])"))
    pieces = F.transform(F.array(_cut(text, F.lit(ENTITY))), lambda found: F.flatten(F.transform(found, lambda p, i: F.when(
        i % 2 == 1, checked(p, found[i - 1])).otherwise(F.array(p)))))[0]
    rest = F.transform(F.array(mention), lambda m: _cut_rest(pieces, lambda p: _cut(p, m)))[0]  # works out the pattern once
    return F.when(F.size(named) > 0, rest).otherwise(pieces)


def _pick(options: list[str], seed: Column, n: int) -> Column:
    """One of ``options``, chosen by the ``n``-th pair of hex digits of ``seed``."""
    at = F.conv(F.substring(seed, 2 * n + 1, 2), 16, 10).cast("int") % len(options)
    return F.array(*map(F.lit, options))[at]


def _surrogate(kind: Column, value: Column, form: Column, seed: Column, turn: int) -> Column:
    """Replacement of the normal form ``value``; ``seed`` is a string of 64 hex digits."""
    digits = F.translate(seed, "abcdef", "274936")
    body = F.substr(digits, F.lit(1), F.length(value) - 1)
    check = (10 - _luhn(F.concat(body, F.lit("0"))) % 10) % 10
    national = F.greatest(F.length(value) - 10, F.lit(0))  # digits of the country code, which stays
    octet = [F.conv(F.substring(seed, i, 2), 16, 10) for i in (1, 3, 5)]
    letters = F.upper(F.translate(seed, "0189", "ghjk"))
    account = F.array_join(F.transform(F.split(F.substr(value, F.lit(5)), "(?<=.)(?=.)"), lambda c, i: F.substr(F.when(
        c.rlike(r"\d"), digits).otherwise(F.upper(F.translate(seed, "0123456789", "ghjklmnpqr"))), i + 1, F.lit(1))), "")
    country = F.substring(value, 1, 2)
    account_check = F.lpad((98 - _mod97(F.concat(account, country, F.lit("00")))).cast("string"), 2, "0")
    name = F.lit(None).cast("string")
    for which, given in GIVEN.items():
        parts = [_pick(SYLLABLES[which[:-2]], seed, n) for n in range(1, 4 + turn % 12)]
        family = F.initcap(F.concat(*parts, F.lit(ENDING[which])))
        # there are few given names, so later draws lengthen them
        first = F.initcap(F.concat(_pick(given, seed, 0), *(parts if turn else [])))
        name = F.when(form == f"{which}_family", family).when(form == f"{which}_given", first).otherwise(name)
    return (F.when(kind == "email", F.concat(F.lit("user."), F.substring(seed, 1, 12), F.lit("@example.org")))
            .when(kind == "ip", F.concat_ws(".", F.lit("10") if turn < 4 else F.conv(F.substring(seed, 9, 2), 16, 10), *octet))
            .when(kind == "ip6", F.concat(F.lit("2001:db8"), *(F.concat(F.lit(":"), F.substring(seed, i, 4)) for i in range(1, 25, 4))))
            .when(kind == "ssn", F.concat(F.lit("9"), F.substring(digits, 1, 8)))  # never issued
            .when(kind == "iban", F.concat(country, account_check, account))
            .when(kind == "card", F.concat(body, check.cast("string")))
            .when(kind == "phone", F.concat(
                F.substr(value, F.lit(1), national), F.substr(digits, F.lit(1), F.length(value) - national)))
            .when(kind == "access_key", F.concat(F.substring(value, 1, 4), F.substring(letters, 1, 16)))
            .when(kind == "name", name)
            .otherwise(F.substr(F.repeat(seed, (F.length(value) / 64).cast("int") + 2 + turn // 256), F.lit(1), F.length(value) + turn // 4)))


def _written(surface: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate in the format of the entity it replaces: digits take its digits' places, an account number skips blanks."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))
    filled = F.aggregate(F.split(surface, "(?<=.)(?=.)"), start, lambda s, c: F.when(
        c.rlike(r"\d") | ((kind == "iban") & (c != " ")), F.struct(F.concat(s["out"], F.substr(surrogate, s["at"], F.lit(1))).alias("out"),
                                 (s["at"] + 1).alias("at"))
    ).otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["at"].alias("at"))))["out"]
    return F.when(kind.isin("card", "phone", "ssn", "iban"), filled).otherwise(surrogate)


def surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """``kind``, ``value`` and a ``surrogate`` of its own for every row of distinct ``kind``, ``value``, ``form``.

    A surrogate that another entity got, or that is itself an entity of the
    corpus, is drawn anew; of several takers the first by value keeps it.
    """
    taken = None
    pending, turn = entities, 0
    while True:
        seed = F.sha2(F.concat_ws("\x1f", F.lit(secret), "kind", "value", F.lit(str(turn))), 256)
        drawn = pending.withColumn("surrogate", _surrogate(F.col("kind"), F.col("value"), F.col("form"), seed, turn))
        first = drawn.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        real = entities.select("kind", F.col("value").alias("surrogate"))
        won = first.join(real, ["kind", "surrogate"], "left_anti")
        if taken is not None:
            won = won.join(taken.select("kind", "surrogate"), ["kind", "surrogate"], "left_anti")
        won = won.select("kind", "value", "surrogate").checkpoint()
        taken = won if taken is None else taken.union(won)
        pending = pending.join(won, ["kind", "value"], "left_anti").checkpoint()
        turn += 1
        if pending.isEmpty():
            return taken


def ordinary_words(texts: DataFrame, names: DataFrame) -> DataFrame:
    """``word`` of each row of ``names`` (``word``, ``n``) that at least ``n`` of ``texts`` (``t``) hold in lower case."""
    held = texts.select(F.explode(F.array_distinct(F.split("t", r"[^\p{L}'’-]+"))).alias("word"))
    return held.groupBy("word").agg(F.count(F.lit(1)).alias("held")).join(names, "word").where("held >= n").select("word")


def replace_personal_data(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """``docs`` with every detected entity in ``text`` replaced, and ``n_replaced`` added.

    ``secret`` keys the surrogates: the same key gives the same surrogates for
    the same corpus.  Null and empty texts and those without entities stay as
    they are, with 0 replaced.  A name that is also an ordinary word of the
    corpus is replaced only after a form of address.  Repeated rows are treated alike; all other
    columns are kept, whatever their names except ``n_replaced``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    columns = [c for c in docs.columns if c != "n_replaced"]
    row = F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row")
    found = docs.select(row, F.col(text).alias("t"))
    hint = F.coalesce(F.col("t").rlike(HINT), F.lit(False))
    plain = found.where(~hint).select("row.*", F.lit(0).alias("n_replaced"))
    held = found.where(hint).withColumn("named", F.regexp_extract_all("t", F.lit(NAMED), F.lit(0))).select(
        "row", "named", _pieces(F.col("t"), F.col("named")).alias("pieces")).withColumn(
        "no", F.monotonically_increasing_id()).checkpoint()

    kind, entity = kind_of(F.col("entity")), F.col("entity")
    value = (F.when(F.col("kind").isin("card", "phone", "ssn"), _digits(entity))
             .when(F.col("kind") == "iban", F.replace(entity, F.lit(" "), F.lit("")))
             .when(F.col("kind").isin("email", "ip6"), F.lower(entity))
             .when(F.col("kind") == "name", F.initcap(entity)).otherwise(entity))
    named = held.select("no", F.explode(F.array_distinct(F.filter("pieces", lambda p, i: (i % 2 == 1) & (p != "")))).alias("entity"),
                        "named").withColumn("kind", kind).withColumn("value", value)
    script = F.when(entity.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    own = F.filter("named", lambda n: F.array_contains(_name_words(n), entity))
    titles = F.transform(own, lambda n: F.regexp_extract(n, r"^[^ .]+", 0))
    gender = F.when(F.arrays_overlap(titles, F.array(*map(F.lit, TITLES["f"]))), "_f").when(
        F.arrays_overlap(titles, F.array(*map(F.lit, TITLES["m"]))), "_m").otherwise("_n")
    given = F.exists(own, lambda n: F.element_at(_name_words(n), -1) != entity)
    named = named.withColumn("form", F.when(F.col("kind") == "name", F.concat(
        script, gender, F.when(given, "_given").otherwise("_family")))).drop("named").checkpoint()
    chosen = surrogates(named.groupBy("kind", "value").agg(F.min("form").alias("form")), secret)
    names = named.where("kind = 'name'").groupBy(F.lower("value").alias("word")).agg(F.count(F.lit(1)).alias("n"))
    ordinary = ordinary_words(found, names).checkpoint()
    chosen = chosen.join(ordinary, (F.col("kind") == "name") & (F.lower("value") == F.col("word")), "left")
    written = named.join(chosen, ["kind", "value"]).select(
        "no", "entity", F.struct(_written(entity, F.col("kind"), F.col("surrogate")).alias("text"),
                                 F.col("word").isNotNull().alias("ordinary")).alias("new"))
    by_row = written.groupBy("no").agg(F.map_from_entries(F.collect_set(F.struct("entity", "new"))).alias("new"))
    pieces, title = F.col("pieces"), rf"(?<!\w)(?:{_TITLE})\.? $"

    def addressed(i: Column) -> Column:  # right after a form of address, or after a given name that is
        return F.get(pieces, i - 1).rlike(title) | ((F.get(pieces, i - 1) == " ") & F.get(pieces, i - 3).rlike(title))

    def new(p: Column, i: Column) -> Column:
        own = F.try_element_at("new", p)
        return F.when((i % 2 == 1) & (p != "") & (~own["ordinary"] | addressed(i)), own["text"])

    merged = held.join(by_row, "no", "left").withColumn("changes", F.transform(pieces, new))
    whole = F.array_join(F.zip_with("changes", pieces, lambda a, b: F.coalesce(a, b)), "")
    changed = F.size(F.filter("changes", lambda c: c.isNotNull()))
    replaced = merged.select("row", whole.alias("whole"), changed.alias("n_replaced")).select(
        *(F.col("whole").alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in columns), "n_replaced")
    return plain.unionByName(replaced)
