"""Replacement of personal data by surrogates of the same kind.

E-mail addresses, phone, card, account and identity numbers, IP addresses,
secret tokens and keys, and names after a form of address are replaced by
values of the same format, drawn from a keyed hash. Where a text names such a
person again without the form of address, that mention is replaced too.

The same value gets the same surrogate everywhere, also where it is written in
another form: an e-mail address in capitals, a card, account or phone number with
other separators, or a phone number with and without the country code +1. Two values
never share a surrogate: those that clash with each other or with a value that really
occurs are drawn again. A name keeps its gender, as told by the form of address, and
its script. Given names and surnames have surrogates of their own, so two people
share a name afterwards only if they did before.

Everything is a DataFrame expression. Only rows that hold personal data are
shuffled, the other texts pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import shared_dir

# Forms of address with the gender they tell.
TITLES = {
    "m": ["Mr", "Mr.", "Sir", "Herr", "Herrn", "Monsieur", "Señor", "Господин", "господин"],
    "f": ["Mrs", "Mrs.", "Ms", "Ms.", "Madame", "Frau", "Señora", "Госпожа", "госпожа"],
}
# Given names to draw from, by gender and script.
GIVEN_NAMES = {
    "m": {"latin": ["Adam", "Ben", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan", "Jan", "Leo"],
          "cyrillic": ["Антон", "Борис", "Глеб", "Денис", "Иван", "Лев", "Олег", "Роман"]},
    "f": {"latin": ["Ada", "Bella", "Clara", "Diana", "Emma", "Flora", "Ines", "Julia", "Lena", "Nora"],
          "cyrillic": ["Алла", "Вера", "Дарья", "Елена", "Ирина", "Майя", "Нина", "Ольга"]},
}
# Ends of further given names, which are made up, by gender and script.
GIVEN_ENDS = {"m": {"latin": "do", "cyrillic": "мир"}, "f": {"latin": "na", "cyrillic": "на"}}
# Syllables of made-up names, by script.
SYLLABLES = {"latin": ["ba", "den", "fo", "gar", "hol", "ka", "lin", "mer", "nor", "pe", "ros", "sta",
                       "tur", "vel", "wi", "zan"],
             "cyrillic": ["ба", "вол", "гор", "дем", "зо", "кар", "лин", "мо", "нов", "пет", "ро", "сав",
                          "тур", "фе", "хол", "шу"]}

_TITLE = "|".join(t.replace(".", r"\.") for titles in TITLES.values() for t in titles)
_NAME = r"\p{Lu}(?:\p{L}|-\p{L}|['’]\p{Lu}){1,40}"
_KEY_START = "(?:[prs]k[-_]|gh[a-z]_|github_pat_|glpat-|xox[a-z]-|hf_|AKIA|ASIA|AIza|eyJ)"
_HEX = "[0-9A-Fa-f]{1,4}"
# One pattern per kind, tried in this order where a word or number starts. Every
# repetition is bounded, so long texts take linear time.
PATTERNS = {
    "email": r"(?<![._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "token": r"(?=[A-Fa-f]{0,31}[0-9])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![A-Za-z0-9])",
    "ip": r"(?<!\.)(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])",
    "ipv6": rf"(?=[A-Fa-f:]{{0,39}}[0-9])(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}}|"
            rf"(?:{_HEX}:){{2,7}}:)(?![0-9A-Za-z]|:[0-9A-Fa-f])",
    "iban": r"(?=[A-Z]{2}(?:[A-Z ]{0,8}[0-9]){10})[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
            r"(?![A-Za-z0-9])",
    "key": rf"(?:{_KEY_START}[A-Za-z0-9_-]{{16,512}}(?:\.[A-Za-z0-9_-]{{10,2048}}){{0,2}}|"
           r"(?=[0-9]{0,128}+(?:[A-Za-z]{1,128}+[0-9]{1,128}+){2})[A-Za-z0-9]{20,128})(?![A-Za-z0-9])",
    "identity": r"(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{6}-(?:[0-9]{7}|[0-9]{4}))(?![0-9A-Za-z]|-[0-9])",
    # With a country code; three, three and four digits; or from a zero on, but no date.
    "phone": r"(?:\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{2,4}\)?){2,5}|"
             r"(?:1[ .-])?\(?[0-9]{3}(?:\) ?|[ .-])[0-9]{3}[ .-][0-9]{4}|"
             r"(?<![0-9][/-])(?![0-9]{2}[ /-][0-9]{2}[ /-][0-9]{4})(?=(?:[ ()/-]{0,2}[0-9]){9})"
             r"\(?0[0-9]{1,4}\)?(?:[ /-]{1,2}[0-9]{2,8}){1,5}|0[1-9][0-9]{8,9})(?![0-9])",
    "card": r"(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9A-Za-z])",
    "name": rf"(?<!\p{{L}})(?:{_TITLE}) {_NAME}(?: {_NAME})?",
}
PATTERN = "(?<![A-Za-z0-9])(?:" + "|".join(PATTERNS.values()) + ")"
# What every text with a match holds; much faster to look for.
HINTS = ["Mr", "Ms", "Sir ", "Herr", "Monsieur", "Señor", "Madame", "Frau", "осподин", "оспожа"]
MAX_DRAWS = 50
# What stays of a phone number: its country calling code, or the zeros that it starts with.
CALLING_CODE = r"^(?:\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})|0+)"


def _sql(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _kind(value: str) -> str:
    """SQL for the kind of a found value."""
    return "CASE " + " ".join(f"WHEN {value} rlike {_sql(f'^(?:{p})$')} THEN '{k}'"
                              for k, p in PATTERNS.items() if k != "name") \
        + f" WHEN {value} rlike {_sql(f'^(?:{_TITLE}) ')} THEN 'surname' ELSE 'key' END"


def _draw(seed: str, n: str) -> str:
    """SQL for draw number ``n`` of a row's keyed hash: an integer from 0."""
    return f"(xxhash64({seed}, {n}) & 9223372036854775807)"


def _letters(value: str, alphabets: dict[str, str]) -> str:
    """SQL that replaces each character found in an alphabet by a drawn one."""
    cases = " ".join(f"WHEN instr('{a}', c) > 0 THEN substr('{a}', 1 + int({_draw('seed', 'i')} % {len(a)}), 1)"
                     for a in alphabets.values())
    return f"array_join(transform(split({value}, ''), (c, i) -> CASE {cases} ELSE c END), '')"


_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _luhn(digits: str) -> str:
    """SQL for the Luhn sum, modulo 10, of the digits of a value."""
    return (f"aggregate(transform(split(reverse(regexp_replace({digits}, '[^0-9]', '')), ''), "
            "(c, i) -> IF(i % 2 = 0, int(c), int(c) * 2 - IF(int(c) > 4, 9, 0))), 0, (a, x) -> a + x) % 10")


def _mod_97(account: str) -> str:
    """SQL for an account number modulo 97, where A counts as 10 and Z as 35."""
    return (f"aggregate(split(replace({account}, ' ', ''), ''), 0, (a, c) -> "
            "(a * IF(ascii(c) > 57, 100, 10) + ascii(c) - IF(ascii(c) > 57, 55, 48)) % 97)")


def _pick(words: list[str], n: str) -> str:
    return f"element_at(array({', '.join(map(_sql, words))}), 1 + int({_draw('seed', n)} % {len(words)}))"


def _plain(match: str) -> str:
    """SQL for a found value without what differs between its forms."""
    digits = f"regexp_replace({match}, '[^0-9]', '')"
    return f"""CASE kind WHEN 'email' THEN lower({match})
        WHEN 'phone' THEN CASE WHEN {digits} rlike '^1[0-9]{{10}}$' THEN right({digits}, 10)
                               WHEN left({match}, 1) = '+' THEN concat('+', {digits}) ELSE {digits} END
        WHEN 'card' THEN {digits}
        WHEN 'iban' THEN replace({match}, ' ', '')
        ELSE {match} END"""


def _in_form_of(match: str, surrogate: str) -> str:
    """SQL for a surrogate in the form of a found value: its capitals, its separators, and
    the digits that its plain form leaves out."""
    def signs(text: str) -> str:
        return f"regexp_replace({text}, '[^0-9A-Za-z]', '')"

    whole = f"concat(left({signs(match)}, length({signs(match)}) - length({signs(surrogate)})), {signs(surrogate)})"
    return f"""CASE WHEN kind = 'email' THEN array_join(zip_with(split({match}, ''), split({surrogate}, ''),
            (c, new) -> IF(c rlike '[A-Z]', upper(new), new)), '')
        WHEN kind IN ('phone', 'card', 'iban') THEN array_join(transform(split({match}, ''), (c, i) ->
            IF(c rlike '[0-9A-Za-z]', substr({whole}, length({signs(f'left({match}, i + 1)')}), 1), c)), '')
        ELSE {surrogate} END"""


def _by_script(value: str, latin: str, cyrillic: str) -> str:
    return f"IF({value} rlike {_sql(chr(92) + 'p{IsCyrillic}')}, {cyrillic}, {latin})"


def _surrogate() -> Column:
    """A surrogate of the plain ``value`` from ``seed``, by kind. Each new draw of a
    name is a syllable longer. Given names come from the list at first."""
    def made_up(script: str, count: str, end: str = "") -> str:
        return f"initcap(concat(array_join(transform(sequence(1, {count}), i -> " \
               f"{_pick(SYLLABLES[script], 'i')}), ''), '{end}'))"

    given = {g: _by_script("value", *(f"IF(draw = 0, {_pick(names[s], '0')}, {made_up(s, 'draw', GIVEN_ENDS[g][s])})"
                                      for s in ("latin", "cyrillic"))) for g, names in GIVEN_NAMES.items()}
    digits = {"digits": _DIGITS}
    top_domain = "substring_index(value, '.', -1)"
    country = f"regexp_extract(value, {_sql(CALLING_CODE)}, 0)"
    key_start = f"regexp_extract(value, {_sql('^' + _KEY_START)}, 0)"
    any_letter = {**digits, "lower": _LOWER, "upper": _UPPER}
    # The check digits of an account number are set so that it is valid.
    account = (f"transform(array({_letters('substr(value, 5)', {**digits, 'upper': _UPPER})}), s -> concat("
               f"left(value, 2), lpad(98 - {_mod_97("concat(s, left(value, 2), '00')")}, 2, '0'), s))[0]")
    # The last digit of a valid card number is set so that the number stays valid.
    card = (f"transform(array({_letters('value', digits)}), s -> IF({_luhn('value')} <> 0, s, "
            f"concat(left(s, length(s) - 1), "
            f"(10 - {_luhn("concat(left(s, length(s) - 1), '0')")}) % 10)))[0]")
    return F.expr(f"""CASE kind
        WHEN 'email' THEN concat({_letters(f"left(value, length(value) - length({top_domain}))",
                                           any_letter)}, {top_domain})
        WHEN 'token' THEN {_letters('value', {**digits, 'lower': _LOWER[:6], 'upper': _UPPER[:6]})}
        WHEN 'ip' THEN array_join(transform(sequence(0, 3), i -> string(1 + {_draw('seed', 'i')} % 254)), '.')
        WHEN 'ipv6' THEN array_join(transform(sequence(1, 8), i -> lower(hex({_draw('seed', 'i')} % 65536))), ':')
        WHEN 'iban' THEN {account}
        WHEN 'key' THEN concat({key_start}, {_letters(f"substr(value, 1 + length({key_start}))", any_letter)})
        WHEN 'identity' THEN {_letters('value', digits)}
        WHEN 'phone' THEN concat({country}, {_letters(f"substr(value, 1 + length({country}))", digits)})
        WHEN 'card' THEN {card}
        WHEN 'given m' THEN {given['m']}
        WHEN 'given f' THEN {given['f']}
        ELSE {_by_script('value', made_up('latin', '3 + draw'), made_up('cyrillic', '3 + draw'))} END""")


def _seed(key: str, *columns: str) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *columns), 256)


def surrogate_table(values: DataFrame, key: str) -> DataFrame:
    """(kind, value, surrogate) of distinct ``values`` (kind, value).

    Surrogates of a kind differ from each other and from every real value;
    those that don't are drawn again.
    """
    def drawn(rows: DataFrame) -> DataFrame:
        return rows.withColumn("seed", _seed(key, "kind", "value", "draw")) \
            .withColumn("surrogate", _surrogate()).drop("seed")

    table = drawn(values.withColumn("draw", F.lit(0))).checkpoint()
    real = table.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("is_real"))
    for _ in range(MAX_DRAWS):
        owners = table.groupBy("kind", "surrogate").agg(F.min("value").alias("owner"))
        clashes = table.join(owners, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left") \
            .where("value <> owner or is_real").select("kind", "value", "draw").checkpoint()
        if clashes.isEmpty():
            return table.drop("draw")
        table = table.join(clashes, ["kind", "value"], "left_anti") \
            .unionByName(drawn(clashes.withColumn("draw", F.col("draw") + 1))).checkpoint()
    raise ValueError(f"surrogates still clash after {MAX_DRAWS} draws")


def _replacements(found: DataFrame, key: str) -> DataFrame:
    """(match, entries) of the distinct matches in column ``match``; entries are
    (part, value, replacement). Part 0 is the match itself. Of a name, the form
    of address stays, and the given name and the surname have their own surrogates;
    parts 1 and 2 are the surname and the given name alone."""
    is_name = F.col("kind") == "surname"
    words = F.split("match", " ")
    parts = found.select("match").distinct().withColumn("kind", F.expr(_kind("match"))) \
        .withColumn("value", F.when(is_name, F.element_at(words, -1)).otherwise(F.expr(_plain("match")))) \
        .withColumn("title", F.when(is_name, words[0])) \
        .withColumn("given", F.when(is_name & (F.size(words) > 2), words[1])) \
        .withColumn("given_kind", F.when(words[0].isin(TITLES["m"]), "given m").otherwise("given f")).checkpoint()
    given = parts.where("given is not null").select(F.col("given_kind").alias("kind"), F.col("given").alias("value"))
    surrogates = surrogate_table(parts.select("kind", "value").unionByName(given).distinct(), key)
    new_given = surrogates.select(F.col("kind").alias("given_kind"), F.col("value").alias("given"),
                                  F.col("surrogate").alias("new_given"))
    return parts.join(surrogates, ["kind", "value"]).join(new_given, ["given_kind", "given"], "left") \
        .select("match", F.expr(f"""filter(array(
        struct(0 AS part, match AS value,
               concat_ws(' ', title, new_given, {_in_form_of('match', 'surrogate')}) AS replacement),
        struct(1 AS part, IF(kind = 'surname', value, null) AS value, surrogate AS replacement),
        struct(2 AS part, given AS value, new_given AS replacement)), x -> x.value is not null)""").alias("entries"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; same rows and columns.

    ``key`` is the secret that the surrogates depend on. Text around the values
    is unchanged; null and empty texts stay as they are.
    """
    shared_dir(docs.sparkSession)
    holds = F.col("text").rlike("[0-9@]")
    for hint in HINTS:
        holds = holds | F.contains("text", F.lit(hint))
    holds = F.coalesce(holds, F.lit(False))
    matches = F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0))
    found = docs.where(holds).select(
        "doc_id", F.xxhash64("text").alias("text_key"),
        F.explode(F.array_distinct(matches)).alias("match")).distinct().checkpoint()
    # A word that is both a surname and a given name in a text counts as the surname.
    by_text = found.join(_replacements(found, key), "match").select("doc_id", "text_key", F.inline("entries")) \
        .groupBy("doc_id", "text_key", "value").agg(F.min(F.struct("part", "replacement")).alias("new")) \
        .groupBy("doc_id", "text_key").agg(
            F.map_from_entries(F.collect_list(F.struct("value", "new.replacement"))).alias("replacements"),
            F.collect_list(F.when(F.col("new.part") > 0, F.col("value"))).alias("names"))

    # Longer names come before those they start with.
    names = F.array_join(F.sort_array("r.names", asc=False), "|")
    pattern = F.when(F.size("r.names") > 0, F.concat(
        F.lit(PATTERN + r"|(?<!\p{L})(?:"), names, F.lit(r")(?!\p{L})"))).otherwise(PATTERN)
    between = F.split("d.text", pattern)
    new = F.transform(F.regexp_extract_all("d.text", pattern, F.lit(0)),
                      lambda match: F.col("r.replacements")[match])
    text = F.array_join(F.zip_with(between, F.concat(new, F.array(F.lit(""))),
                                   lambda before, value: F.concat(before, value)), "")
    replaced = docs.where(holds).alias("d").join(by_text.alias("r"), F.expr(
        "d.doc_id <=> r.doc_id and xxhash64(d.text) = r.text_key"), "left").select(
        *[F.when(F.col("r.text_key").isNull(), F.col("d.text")).otherwise(text).alias(c)
          if c == "text" else F.col(f"d.`{c}`") for c in docs.columns])
    return docs.where(~holds).unionByName(replaced)
