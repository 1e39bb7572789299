"""Replace personal data in texts by made-up values of the same kind.

Every value is reduced to a normal form: an address to lower case, a number to
its digits, a name to its single words. A form always gets the same surrogate
under one key, which is then laid into the format of each mention, so mentions
of one person, card or address stay recognisable as such, and different values
get different ones. Surrogates keep what readers and parsers rely on: an
address keeps its top-level domain and punctuation, a card its length, first
digit and check digit, a phone number its country code and grouping, a name its
title, gender, number of words and script. Digits of any script become ASCII.

Proposals come from a keyed hash. Those that equal a real value or another
surrogate are drawn again until none do. After ``SAME_LENGTH`` attempts they
grow, so that no format runs out of them.

Names are found by what stands before them, such as a title, or by a common
given name before a single surname. Their words are then replaced wherever the
same text repeats them, except after an article.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.session import cut_lineage

#: Attempts at a surrogate as long as the value; each later one adds a character.
SAME_LENGTH = 4

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: Kinds of personal data in order of precedence. Each pattern can only begin where no longer run of its characters does.
#: Groups repeat a bounded number of times, here and below: each repeat takes room on the matcher's stack.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]+@(?!\.)[\w.-]*\.\p{L}{2,}",
    "ip": rf"(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\w|\.\d)",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "card": r"(?<![\w.+-])(?:(?:[3-6]\d|2[2-7])\d{2}(?<four>[ -]?)\d{4}\k<four>\d{4}\k<four>\d{1,4}|3\d{3}(?<six>[ -])\d{6}\k<six>\d{4,5}|[3-6]\d{16,18})(?!\w|-\d)",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}(?!\w)|(?<![\w+.-])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\w|-\d)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?!\w|-\d)",
}
_ANY = "(?U)" + "|".join(PATTERNS.values())
#: Each of these kinds holds an @ or a digit of some script.
_HINT = r"[@\p{Nd}]"

_FEMALE = "Mrs|Ms|Miss|Madam|Dame|Lady|Frau|Fräulein|Madame|Mme|Mademoiselle|Mlle|Señora|Señorita|Sra|Srta|Doña|Signora|Г-жа|Госпожа"
_MALE = "Mr|Mister|Sir|Herrn?|Monsieur|Señor|Sr|Don|Signor|Г-н|Господин"
_TITLES = rf"(?:(?:{_FEMALE}|{_MALE}|Dr|Doctor|Doktor|Docteur|Doctora?|Prof|Professor|Professeur|Profesora?|Доктор|Профессор)\.? ){{1,4}}"
_KNOWN_FEMALE = (
    "Alice|Amanda|Ana|Andrea|Angela|Anna|Anne|Barbara|Birgit|Camille|Carmen|Caroline|Catherine|Charlotte|Christine|Claudia|Deborah|Elena|Elizabeth|Emily|Emma|"
    "Eva|Hannah|Heike|Helen|Isabel|Isabelle|Jane|Jennifer|Jessica|Julia|Julie|Karen|Katharina|Laura|Linda|Lisa|Lucía|Margaret|Maria|María|Marie|Martina|Mary|"
    "Monika|Nancy|Nathalie|Nicole|Olivia|Patricia|Petra|Rachel|Rebecca|Sabine|Sandra|Sarah|Sofia|Sophie|Stephanie|Susan|Susanne|Ursula|"
    "Анна|Елена|Ирина|Мария|Наталья|Ольга|Светлана|Татьяна"
)
_KNOWN_MALE = (
    "Alexander|Andreas|Andrew|Anthony|Antonio|Benjamin|Brian|Carlos|Charles|Christian|Christopher|Daniel|David|Edward|Eric|Fernando|François|Frank|George|Hans|"
    "Henry|Jacques|James|Jan|Javier|Jean|Jeffrey|John|Jorge|José|Joseph|Joshua|Juan|Jürgen|Kevin|Klaus|Laurent|Luis|Manuel|Markus|Martin|Matthew|Michael|Michel|"
    "Miguel|Nicolas|Patrick|Paul|Peter|Philippe|Pierre|Richard|Robert|Ronald|Ryan|Stefan|Stephen|Steven|Thomas|Timothy|William|Wolfgang|"
    "Александр|Алексей|Андрей|Владимир|Дмитрий|Иван|Михаил|Сергей"
)
#: Words that often begin a line or sentence and aren't names.
_COMMON = (
    "The|This|That|These|Those|An?|And|But|Or|If|In|On|At|It|He|She|We|You|They|There|What|When|Where|Who|How|Why|Is|Are|Was|For|From|To|With|My|Our|Your|His|Her|"
    "Not?|Yes|All|As|By|So|Please|Der|Die|Das|Den|Dem|Eine?|Und|Aber|Ist|Sie|Er|Es|Wir|Ich|Ihr|Im|Am|Zu|Mit|Von|Le|La|Les|Une?|Des|Et|Mais|Il|Elle|Nous|Vous|Je|"
    "Ce|Cette|Dans|En|Au|El|Los|Las|Una|Pero|Su|De|Del|И|В|Не|На|Я|Он|Она|Мы|Вы|Это"
)
_WORD = rf"(?!(?:{_COMMON})(?![\w'’-]))(?=\p{{Lu}}(?:\p{{L}}|['’]\p{{L}}{{2}}))\p{{Lu}}[\p{{L}}\p{{M}}]*(?:['’-]\p{{L}}[\p{{L}}\p{{M}}]+){{0,3}}"
_BETWEEN = r" (?:\p{Lu}\. )?(?:(?:von|van|zu|de|der|den|del|della|di|da|dos|la|le|du|al|bin|ibn) ){0,3}"
_INTRODUCED = (
    r"(?:[Mm]y name is|[Mm]ein Name ist|[Ii]ch heiße|[Jj]e m['’]appelle|[Mm]e llamo|[Mm]i nombre es|[Мм]еня зовут|[Ss]igned(?: by)?:?|Name:|Contact:) "
    r"|(?:[Rr]egards|[Ss]incerely|[Ww]ishes|[Yy]ours|Best|Cheers|Thanks|Grüßen?|Grüße|Cordialement|Atentamente|Saludos|[Уу]важением)[,.!]?[^\S\n]*+\n\s*+(?=[^\n]{2,40}(?:\n|\z))"
)
_BEFORE = rf"(?:{_INTRODUCED})?(?:{_TITLES}{_BETWEEN[1:]})?"
#: What stands before other things than people, such as "the North".
_NO_PERSON = r"(?<!\b(?:[Tt]he|[Aa]n?|[Dd]er|[Dd]ie|[Dd]as|[Dd]en|[Dd]em|[Ll]es?|[Ll]a|[Uu]ne?|[Ee]l|[Ll]os|[Ll]as) )"
#: Given names alone are a sign only for one surname: more capitalised words make up another kind of name.
_GIVEN_AND_SURNAME = rf"(?:(?:{_KNOWN_FEMALE}|{_KNOWN_MALE})[ -]){{1,3}}{_BETWEEN[1:]}{_WORD}(?![\w'’-]| \p{{Lu}}\p{{Ll}})"
#: A name with what tells that it is one.
_PERSON = (
    rf"(?U)(?<!\w)(?:(?:(?=\p{{Lu}}){_TITLES}{_BETWEEN[1:]}|(?:{_INTRODUCED})(?:{_TITLES})?){_WORD}(?:{_BETWEEN}{_WORD}){{0,2}}"
    rf"|{_NO_PERSON}(?=\p{{Lu}}){_GIVEN_AND_SURNAME})"
)

_DIGITS = "".join(c for c in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.category(c) == "Nd")
_ASCII_DIGITS = "".join(str(unicodedata.decimal(c)) for c in _DIGITS)
_COUNTRY = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

_LATIN, _CYRILLIC, _GREEK = "abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшэюя", "αβγδεζηθικλμνξοπρστυφχψω"
_GIVEN = {
    ("latin", True): ["Anna", "Clara", "Elena", "Julia", "Laura", "Maria", "Nora", "Sofia"],
    ("latin", False): ["Adam", "Daniel", "David", "Jonas", "Lucas", "Martin", "Oscar", "Simon"],
    ("cyrillic", True): ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья"],
    ("cyrillic", False): ["Антон", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Юрий"],
}
_SYLLABLES = {
    "latin": ["ba", "den", "fel", "gar", "hol", "kes", "lin", "mor", "nas", "per", "ros", "sten", "tal", "ver", "win", "zan"],
    "cyrillic": ["ба", "ви", "гор", "дан", "ко", "лев", "мо", "нов", "пет", "ра", "сок", "тар", "фи", "хар", "чер", "шу"],
}


def _draw(seed: Column, place: Column | int, below: Column | int) -> Column:
    """A number below ``below`` from a hash in hexadecimal digits; places repeat after 125."""
    return (F.conv(F.substring(seed, F.lit(place) % 125 + 1, F.lit(4)), 16, 10).cast("int") % below).cast("int")


def _pick(values: list[str], seed: Column, place: Column | int) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), _draw(seed, place, len(values)) + 1)


def _scramble(form: Column, seed: Column, spared: Column | int = 0) -> Column:
    """Other letters and digits, of the same script where it has an alphabet here; the first ``spared`` characters stay."""

    def letter(char: Column, place: Column) -> Column:
        drawn = char
        for alphabet, letters in ((_LATIN, r"\p{L}"), (_GREEK, r"\p{IsGreek}"), (_CYRILLIC, r"\p{IsCyrillic}"), ("0123456789", r"\d")):
            drawn = F.when(char.rlike(letters), F.substring(F.lit(alphabet), _draw(seed, place * 3, len(alphabet)) + 1, F.lit(1))).otherwise(drawn)
        return F.when(place < spared, char).otherwise(drawn)

    return F.array_join(F.transform(F.split(form, ""), letter), "")


def _with_check_digit(number: Column) -> Column:
    """The digits with the last one set so that the card checksum holds."""
    digits = F.transform(F.split(F.reverse(number), ""), lambda d: d.cast("int"))

    def counted(digit: Column, place: Column) -> Column:
        return F.when(place == 0, 0).when(place % 2 == 1, digit * 2 % 10 + F.floor(digit / 5).cast("int")).otherwise(digit)

    total = F.aggregate(F.transform(digits, counted), F.lit(0), lambda a, b: a + b)
    return F.concat(F.substring(number, F.lit(1), F.char_length(number) - 1), F.pmod(-total, F.lit(10)).cast("string"))


def _name(form: Column, given: Column, female: Column, seed: Column, attempt: Column) -> Column:
    """A listed given name at first, and a made-up word later and for surnames."""
    name = F.lit(None).cast("string")
    for script, syllables in _SYLLABLES.items():
        parts = F.transform(F.sequence(F.lit(1), attempt + 3), lambda i: _pick(syllables, seed, i * 5))
        listed = F.when(female, _pick(_GIVEN[script, True], seed, 0)).otherwise(_pick(_GIVEN[script, False], seed, 0))
        new = F.when(given & (attempt < SAME_LENGTH), F.lower(listed)).otherwise(F.array_join(parts, ""))
        name = F.when(form.rlike(r"\p{IsCyrillic}") if script == "cyrillic" else F.lit(True), new).otherwise(name)
    return name


def propose(kind: Column, form: Column, given: Column, female: Column, attempt: Column, key: str) -> Column:
    """The surrogate that a normal form gets at an attempt, in normal form too."""

    def seed(*of: Column) -> Column:
        return F.concat(*(F.sha2(F.concat_ws("\0", F.lit(key), F.lit(half), kind, attempt, *of), 256) for half in "12"))

    whole = seed(form)
    added = F.greatest(F.lit(0), attempt - (SAME_LENGTH - 1))
    longer = F.concat(form, F.repeat(F.lit("0"), added))
    local, domain = F.substring_index(form, "@", 1), F.substring_index(form, "@", -1)
    top = F.concat(F.lit("."), F.substring_index(domain, ".", -1))
    site = F.substring(domain, F.lit(1), F.char_length(domain) - F.char_length(top))
    octets = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (_draw(whole, i * 7, 254) + 1).cast("string")), ".")
    wide = F.concat(F.lit("2001:db8"), *(F.concat(F.lit(":"), F.substring(whole, i, 4)) for i in range(1, 25, 4)))
    return (
        F.when(kind == "email", F.concat(_scramble(F.concat(local, F.repeat(F.lit("x"), added)), seed(local)), F.lit("@"), _scramble(site, seed(domain)), top))
        .when(kind == "ip", F.when(added > 0, wide).otherwise(octets))
        .when(kind == "card", _with_check_digit(_scramble(longer, whole, 1)))
        .when(kind == "iban", F.upper(_scramble(longer, whole, 2)))
        .when(kind == "phone", _scramble(longer, whole, F.char_length(F.regexp_extract(form, _COUNTRY, 0))))
        .when(kind == "name", _name(form, given, female, whole, attempt))
        .otherwise(_scramble(longer, whole))
    )


def _ascii(value: Column) -> Column:
    return F.translate(value, _DIGITS, _ASCII_DIGITS)


def kind_of(value: Column) -> Column:
    """The kind of a found value; null for a card number with a wrong checksum and an address with an empty part."""
    kind = reduce(lambda rest, k: F.when(value.rlike(f"(?U)^(?:{PATTERNS[k]})$"), k).otherwise(rest), reversed(PATTERNS), F.lit("name"))
    digits = F.regexp_replace(_ascii(value), r"\D", "")
    wrong = ((kind == "card") & (_with_check_digit(digits) != digits)) | ((kind == "email") & value.contains(".."))
    return F.when(~wrong, kind)


def normal_form(kind: Column, value: Column) -> Column:
    """What all mentions of one value share. Phone numbers without a country code are North American."""
    plain = _ascii(value)
    national = F.regexp_replace(F.replace(plain, F.lit("(0)"), F.lit("")), r"\D", "")
    return (
        F.when(kind.isin("email", "name"), F.lower(value))
        .when(kind == "ip", plain)
        .when(kind == "iban", F.replace(plain, F.lit(" "), F.lit("")))
        .when(kind == "phone", F.when(value.startswith("+"), national).otherwise(F.concat(F.lit("1"), national)))
        .otherwise(F.regexp_replace(plain, r"\D", ""))
    )


def lay_out(kind: Column, value: Column, surrogate: Column) -> Column:
    """The surrogate in the format of a mention; what it has more than the value follows at the end."""

    def cased(char: Column, place: Column) -> Column:
        return F.when(F.substring(value, place + 1, F.lit(1)).rlike(r"\p{Lu}"), F.upper(char)).otherwise(char)

    def fill(done: Column, char: Column) -> Column:
        filled = char.rlike("[0-9A-Z]")
        new = F.when(filled, F.substring(surrogate, done.used + 1, F.lit(1))).otherwise(char)
        return F.struct(F.concat(done.out, new).alias("out"), (done.used + filled.cast("int")).alias("used"))

    trunk = F.when(kind == "phone", F.replace(_ascii(value), F.lit("(0)"), F.lit("(o)"))).otherwise(_ascii(value))
    skipped = F.when((kind == "phone") & ~value.startswith("+"), 1).otherwise(0)
    start = F.struct(F.lit("").alias("out"), skipped.alias("used"))
    filled = F.aggregate(F.split(trunk, ""), start, fill, lambda done: F.concat(done.out, F.substring(surrogate, done.used + 1, F.char_length(surrogate))))
    return (
        F.when(kind == "email", F.when(value == F.lower(value), surrogate).otherwise(F.array_join(F.transform(F.split(surrogate, ""), cased), "")))
        .when(kind == "ip", surrogate)
        .when(kind == "name", F.initcap(surrogate))
        .otherwise(F.replace(filled, F.lit("(o)"), F.lit("(0)")))
    )


def _name_words(person: Column) -> Column:
    """The words of a name found by ``_PERSON``, without what stands before it."""
    return F.regexp_extract_all(F.regexp_replace(person, f"(?U)^{_BEFORE}", ""), F.lit(rf"(?U)(?<!\w){_WORD}(?!\.)"), F.lit(0))


def name_roles(people: DataFrame) -> DataFrame:
    """``people(person)`` -> ``(form, given, female)``: whether a word is mostly a given name, and mostly a woman's."""
    person = F.col("person")
    female = F.when(person.rlike(rf"(?U)\b(?:{_FEMALE}|{_KNOWN_FEMALE})\b"), 1).when(person.rlike(rf"(?U)\b(?:{_MALE}|{_KNOWN_MALE})\b"), -1).otherwise(0)
    words = people.select(female.alias("female"), _name_words(person).alias("words"))
    words = words.select("female", F.size("words").alias("n"), F.posexplode("words").alias("place", "word"))
    given = F.when(F.col("place") < F.col("n") - 1, 1).otherwise(-1)
    return words.groupBy(F.lower("word").alias("form")).agg((F.sum(given) > 0).alias("given"), (F.sum("female") > 0).alias("female"))


def assign_surrogates(values: DataFrame, key: str, roles: DataFrame | None = None) -> DataFrame:
    """``values(value)`` -> ``(value, kind, surrogate)``, one row for each distinct value that is personal data."""
    real = values.select("value").distinct().withColumn("kind", kind_of(F.col("value"))).filter("kind is not null")
    real = cut_lineage(real.withColumn("form", normal_form(F.col("kind"), F.col("value"))))
    pending = real.select("kind", "form").distinct()
    if roles is None:
        pending = pending.withColumns({"given": F.lit(False), "female": F.lit(False)})
    else:
        pending = pending.join(roles, "form", "left").fillna(False, ["given", "female"])
    pending = pending.withColumn("attempt", F.lit(0))
    done = []
    while True:
        drawn = cut_lineage(pending.withColumn("new", propose(*map(F.col, ("kind", "form", "given", "female", "attempt")), key)))
        taken = reduce(DataFrame.unionByName, [d.select("new") for d in done], real.select(F.col("form").alias("new")))
        free = drawn.join(taken, "new", "left_anti")
        done.append(cut_lineage(free.groupBy("new").agg(F.min(F.struct("form", "kind")).alias("v")).select("v.*", "new")))
        pending = cut_lineage(drawn.join(done[-1], ["kind", "form"], "left_anti").withColumn("attempt", F.col("attempt") + 1).drop("new"))
        if pending.isEmpty():
            found = real.join(reduce(DataFrame.unionByName, done), ["kind", "form"])
            return found.select("value", "kind", lay_out(F.col("kind"), F.col("value"), F.col("new")).alias("surrogate"))


def find_people(text: Column) -> Column:
    """Names in a text column, each with what tells that it is one."""
    return F.regexp_extract_all(text, F.lit(_PERSON), F.lit(0))


def value_pattern(people: Column) -> Column:
    """What to replace in a text that names ``people``: every kind of data, and each word of the names."""
    words = F.sort_array(F.array_distinct(F.flatten(F.transform(people, _name_words))), asc=False)
    return F.when(F.size(words) > 0, F.concat(F.lit(rf"{_ANY}|(?<!\w){_NO_PERSON}(?:"), F.array_join(words, "|"), F.lit(r")(?!\w)"))).otherwise(F.lit(_ANY))


def find_values(text: Column, people: Column) -> Column:
    """Personal data in a text column, in order; null where there is none."""
    found = F.regexp_extract_all(text, value_pattern(people), F.lit(0))
    return F.when((F.size(people) > 0) | text.rlike(_HINT), F.when(F.size(found) > 0, found))


def replace_personal_data(docs: DataFrame, key: str, text: str = "text", id_: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: ``id_``, ``text`` with surrogates, and ``n_replaced``.

    A name counts once, whatever its words. Only texts with personal data are
    shuffled; others pass through as they are, null ones included. Repeated
    rows get equal results, each its own row. An empty table gives no rows.
    """
    rows = docs.select(F.col(id_).alias("id"), F.col(text).alias("text")).withColumn("people", find_people(F.col("text")))
    rows = rows.withColumn("found", find_values(F.col("text"), F.col("people")))
    clean = rows.filter("found is null").select("id", "text", F.lit(0).alias("n_replaced"))
    marked = rows.filter("found is not null").withColumn("hash", F.xxhash64("id", "text"))
    texts = cut_lineage(marked.select("hash", "people", "found").distinct())
    mentions = texts.select("hash", F.posexplode("found").alias("place", "value"))
    surrogates = assign_surrogates(mentions, key, name_roles(texts.select(F.explode("people").alias("person"))))
    new = F.struct("place", F.coalesce("surrogate", "value").alias("value"), "kind")
    replaced = mentions.join(surrogates, "value", "left").groupBy("hash").agg(F.array_sort(F.collect_list(new)).alias("new"))
    replaced = replaced.join(texts.select("hash", value_pattern(F.col("people")).alias("pattern")), "hash")
    changed = marked.select("id", "text", "hash").join(replaced, "hash").select("id", "new", F.split("text", F.col("pattern"), -1).alias("pieces"))
    joined = F.zip_with("pieces", F.col("new.value"), lambda piece, value: F.concat(piece, F.coalesce(value, F.lit(""))))

    def counts(value: Column, place: Column) -> Column:
        goes_on = (value.kind == "name") & F.get("new.kind", place - 1).eqNullSafe("name") & (F.get("pieces", place) == " ")
        return value.kind.isNotNull() & ~((place > 0) & goes_on)

    changed = changed.select("id", F.array_join(joined, "").alias("text"), F.size(F.filter("new", counts)).alias("n_replaced"))
    return clean.unionByName(changed).select(F.col("id").alias(id_), F.col("text").alias(text), "n_replaced")
