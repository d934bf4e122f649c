"""Java regex patterns, given names and alphabets for detecting and replacing personal data (PII)."""

# Common given names by script and gender. Names that are also everyday words are excluded.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Amanda Anna Barbara Camille Carmen Catherine Charlotte Claudia
        Elena Elizabeth Emily Emma Fatima Helga Ingrid Isabel Jane Jennifer Jessica Julia Karen
        Laura Linda Lucía Margaret Maria Mary Monika Nathalie Olivia Patricia Priya Sabine Sandra
        Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Andreas Andrew Antonio Carlos Charles Christopher Daniel David Diego
        Edward Fernando François George Henry Jacques James Javier John José Joseph Juan Jürgen
        Klaus Luis Matthew Michael Miguel Mohammed Nicolas Oliver Pablo Paul Peter Philippe Richard
        Robert Stefan Thomas William""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    (
        "Greek",
        "female",
    ): "Αγγελική Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος".split(),
}

# Honorifics. The word after one is treated as a name, even if it is not in GIVEN_NAMES.
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Madame Monsieur Mme Señor Señora Sr Sra".split()
)

# Surname suffixes that indicate gender, and are therefore preserved.
GENDERED_SUFFIXES = """ova eva ová ov ev ska ski skaya sky dóttir
    ова ева ина ов ев ин ская ский ου ος ης ας""".split()

# Each character is replaced from the first alphabet whose pattern it matches, so that digits stay
# digits, letters keep their script and names remain pronounceable.
ALPHABETS = {
    r"\p{Nd}": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхчш",
    "[αεηιουωάέήίόύώ]": "αεηιου",
    r"\p{IsGreek}": "βγδζθκλμνπρστφχ",
    r"\p{IsArabic}": "ابتجحدرزسشعفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטילמנסעפקרשת",
    r"\p{IsDevanagari}": "कखगचजटडतदनपबमयरलवशसह",
    r"\p{IsThai}": "กขคงจชดตทนบปพมยรลวสห",
    r"\p{IsHan}": "王李张刘陈杨黄赵周吴伟芳娜敏静强磊军洋勇",
    r"\p{IsHiragana}": "あいうえおかきくけこさしすせそたちつてと",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスセソタチツテト",
    r"\p{IsHangul}": "김이박최정강조윤장임민서지현준우영수진호",
    r"\p{L}": "bcdfghjklmnprstvwz",
}

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_NUMBER_END = r"(?![\p{L}\p{N}]|[.,-]\d)"

EMAIL_PATTERN = (
    r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}"
)

# Numeric identifiers. The first matching pattern determines the kind.
NUMBER_PATTERNS_BY_KIND = {
    "ip": rf"{_OCTET}(?:\.{_OCTET}){{3}}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "card": r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "phone": r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
    r"|\+\d(?:[ .-]?\(?\d\)?){6,13}[ .-]?\d",
}

NUMBER_PATTERN = rf"(?=[\d+(])(?<!\d[.,-])(?:{'|'.join(NUMBER_PATTERNS_BY_KIND.values())}){_NUMBER_END}"
IDENTIFIER_PATTERN = f"{EMAIL_PATTERN}|{NUMBER_PATTERN}"

WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"
NAME_PATTERN = r"\p{Lu}\p{Ll}{1,30}+(?:\p{Lu}\p{Ll}{1,30}+)?"

_GIVEN_NAME_PATTERN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_TITLE_PATTERN = rf"(?:{'|'.join(TITLES)})\.?"

# A title or a known given name, followed by one to three more names on the same line.
_NAME_PREFIX_PATTERN = (
    rf"(?:{_TITLE_PATTERN}(?: {_TITLE_PATTERN})?|{_GIVEN_NAME_PATTERN})"
)
PERSON_PATTERN = rf"(?=\p{{Lu}}){WORD_START}{_NAME_PREFIX_PATTERN}(?:[ -]{NAME_PATTERN}){{1,3}}{WORD_END}"

# Fast prefilter: every PERSON_PATTERN match contains one of these words before a capital letter.
NAME_PREFIXES = [*TITLES, *(name for names in GIVEN_NAMES.values() for name in names)]
WORD_BEFORE_CAPITAL = r"\p{Lu}\p{Ll}++(?=\.?[ -]\p{Lu})"
