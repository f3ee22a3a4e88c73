"""Regex patterns, name lists and alphabets used to detect personal data (PII) and generate surrogates."""

from typing import NamedTuple


class EntityPattern(NamedTuple):
    """Java regular expressions that define an entity type.

    ``form`` matches the full mention. ``head`` and ``tail`` match a non-identifying prefix and suffix
    that are preserved, such as a country code or a grammatical ending. ``before`` is a lookbehind
    that the mention must satisfy.
    """

    form: str
    head: str = ""
    tail: str = ""
    before: str = ""


# Common given names by script and gender. Used to detect names and as the preferred surrogates.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Amanda Angela Anna Barbara Camille Carmen Charlotte Claudia Elizabeth Emily Emma
        Fatima Giulia Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lucía Margaret Maria Marie Mary
        Monika Nathalie Olivia Patricia Priya Sabine Sarah Sophie Susan Ursula""",
    (
        "Latin",
        "male",
    ): """Ahmed Andrew Antonio Bob Carlos Charles Daniel David François George Giovanni Hans
        Jacques James Javier John Joseph José Juan Jürgen Klaus Lukas Matthew Michael Miguel Mohammed Nicolas Paul
        Peter Philippe Pierre Rahul Richard Robert Stefan Thomas William Wolfgang""",
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης",
}

# Typical given-name suffixes by gender, and the suffix used for synthetic names in each script.
GIVEN_NAME_ENDINGS = {
    "female": "a|ie|ine|ette|elle|lyn|[ая]|[αάηή]",
    "male": "o|us|er|rt|ld|rd|vin|ck|[бвгдйлмнпрст]|ς",
}
SYNTHETIC_NAME_ENDINGS = {
    ("Latin", "female"): "a",
    ("Latin", "male"): "o",
    ("Cyrillic", "female"): "а",
    ("Cyrillic", "male"): "ор",
    ("Greek", "female"): "α",
    ("Greek", "male"): "ος",
}

# Honorifics that precede a name, keyed by the gender they indicate.
TITLES = {
    "female": "Mrs Ms Miss Frau Madame Mme Señora Sra".split(),
    "male": "Mr Herr Monsieur Señor Sr".split(),
    None: "Dr Prof".split(),
}

# Lowercase particles that can appear within a name.
NAME_PARTICLES = (
    "al bin da de del della den der di dos du el ibn la le ter van von".split()
)

# In uncased scripts, names are detected by an honorific: before the name in Arabic, after it in Chinese and Japanese.
# A Chinese name must start with one of the most common family names.
_ARABIC_TITLE = "(?:السيدة|السيد|الدكتورة|الدكتور) "
_CHINESE_TITLE = "先生|女士|小姐|教授|博士"
_JAPANESE_TITLE = "さん|様"
_CHINESE_FAMILY_NAME = "[王李张刘陈杨黄赵吴周徐孙马朱胡郭何林高罗]"

# Context keywords that mark the following number as a payment card even if its check digit is invalid.
CARD_CUE = r"(?i:card|visa|amex|karte|carte|tarjeta)\D{1,20}+"

# Street suffixes in English addresses.
STREET_TYPES = (
    "Street Avenue Road Lane Drive Boulevard Terrace Crescent Ave Rd Blvd".split()
)

# IBAN length by country code.
IBAN_LENGTHS = {
    "AT": 20,
    "BE": 16,
    "BG": 22,
    "CH": 21,
    "CZ": 24,
    "DE": 22,
    "DK": 18,
    "ES": 24,
    "FI": 18,
    "FR": 27,
    "GB": 22,
    "GR": 27,
    "HU": 28,
    "IE": 22,
    "IT": 27,
    "LU": 20,
    "NL": 18,
    "NO": 15,
    "PL": 28,
    "PT": 25,
    "RO": 24,
    "SE": 24,
    "TR": 26,
    "UA": 29,
}

# Replacement characters for each character class, so that surrogates keep their script and stay pronounceable.
ALPHABETS = {
    r"\d": "0123456789",
    "[aeiou]": "aeiou",
    "[a-z]": "bcdfghjklmnprstvwz",
    "[à-æè-ïò-öø-ü]": "áàäéèêíóöúü",
    "[аеёиоуыэюя]": "аеиоуыя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхш",
    "[αεηιουω]": "αεηιουω",
    "[άέήίόύώ]": "άέήίόύώ",
    r"\p{IsGreek}": "βγδζθκλμνξπρτφχ",
    r"\p{IsArabic}": "ابتجحدرسعفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטילמנסעפקרשת",
    r"\p{IsDevanagari}": "कगचजतदनपबमयरलवसह",
    r"\p{IsHiragana}": "あいうえおかきくけこさしすせそ",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスセソ",
    r"\p{IsHangul}": "가나다라마바사아자차카타파하",
    r"\p{IsHan}": "王李张刘陈杨黄赵周吴明华文平安",
    r"\p{L}": "bcdfghjklmnprstvwz",
}

_EMAIL_LOCAL_CHAR = r"[\p{L}\d._%+-]"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_TEN_DIGIT_PHONE = r"(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
_NATIONAL_PHONE = (
    r"(?<!\d[ .])0[1-9](?:\d \d{4} \d{4}|\d\d \d{3} \d{4}|\d{3} \d{6}|(?: \d\d){4})"
)
_INTERNATIONAL_PHONE = r"\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ -]?\d){7,12}(?!\.\d)"
_IPV6_GROUP = r"\p{XDigit}{1,4}"
_IPV6 = rf"(?:{_IPV6_GROUP}:){{7}}{_IPV6_GROUP}|(?=[a-fA-F]{{0,3}}\d)(?:{_IPV6_GROUP}:){{1,6}}(?::{_IPV6_GROUP}){{1,6}}"
_IBAN = "|".join(
    rf"{country}\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for country, length in IBAN_LENGTHS.items()
)
_STREET_TYPE = f" (?:{'|'.join(STREET_TYPES)})"
_TOKEN_PREFIX = r"AKIA|gh[opsru]_|sk-|[sp]k_(?:live|test)_|xox[abp]-"
# Secrets have no maximum length, so these patterns repeat a single character class, which Java matches without recursion.
# A candidate qualifies if it contains a digit or is longer than any real word, which bounds the lookahead.
_HEX_KEY = r"\p{XDigit}{32,}+"
_TOKEN = rf"(?:{_TOKEN_PREFIX})(?=[a-z_-]{{0,256}}+[\w-])[\w-]{{15,}}\p{{Alnum}}"
# Colons are also common in prose, so a value after a colon must contain a digit.
_CREDENTIAL_ASSIGNMENT = (
    r"(?i:password|passwd|pwd|secret|token|(?:api|access|private)[_-]?key)"
    r"""["']? ?(?:=|:(?= ?[^\s\d]{0,256}+\S)) ?["']?"""
)

# Order matters: if several entity types match at the same position, the first takes precedence.
ENTITY_PATTERNS = {
    "email": EntityPattern(
        # Only try an unbounded local part at the start of a character run, which keeps matching linear.
        rf"(?:(?<![._%+-]){_EMAIL_LOCAL_CHAR}++|[\p{{L}}\d]{_EMAIL_LOCAL_CHAR}{{0,63}}+)@[\p{{L}}\d.-]+\.\p{{L}}{{2,}}+",
        tail=r"\.\p{L}+",
    ),
    "ip_address": EntityPattern(rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    "bank_account": EntityPattern(rf"(?=[A-Z]{{2}}\d)(?:{_IBAN})"),
    "card": EntityPattern(
        r"(?<!\d\.)\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
    ),
    "social_security": EntityPattern(r"\d{3}-\d{2}-\d{4}"),
    "phone": EntityPattern(
        rf"(?:\+\d{{1,3}}[ .-]?|1[.-])?{_TEN_DIGIT_PHONE}|{_INTERNATIONAL_PHONE}|{_NATIONAL_PHONE}",
        head=r"\+1|1[.-]|\+\d{1,3}(?!\d)|\+\d\d",
    ),
    "street": EntityPattern(
        r"\d{1,5}\p{Alpha}?(?: \p{Lu}\p{Ll}{1,24}+){1,3}" + _STREET_TYPE,
        tail=_STREET_TYPE,
    ),
    "hex": EntityPattern(
        rf"{_HEX_KEY}|{_IPV6}|(?:\p{{XDigit}}{{2}}:){{5}}\p{{XDigit}}{{2}}",
        before=r"(?=\p{XDigit})(?<!(?i:commit|revision|checksum)(?:[ /]|: ))",
    ),
    "token": EntityPattern(_TOKEN, head=_TOKEN_PREFIX),
    # Skip values that match the hex or token pattern, so they get the same surrogate in every context.
    "credential": EntityPattern(
        rf"""{_CREDENTIAL_ASSIGNMENT}(?!{_HEX_KEY}(?![\p{{L}}\d])|{_TOKEN})[^\s"']{{5,}}[\p{{L}}\d]""",
        head=_CREDENTIAL_ASSIGNMENT,
    ),
    "private_key": EntityPattern(
        r"[\p{Alnum}+/]{40}[\p{Alnum}+/\s]*\p{Alnum}",
        before=r"(?<=PRIVATE KEY-----\s\s?)",
    ),
}

UNCASED_NAME = EntityPattern(
    rf"{_CHINESE_FAMILY_NAME}\p{{IsHan}}{{0,2}}(?:{_CHINESE_TITLE})|\p{{IsHan}}{{2,4}}(?:{_JAPANESE_TITLE})"
    rf"|{_ARABIC_TITLE}\p{{IsArabic}}++(?: \p{{IsArabic}}++)?",
    head=_ARABIC_TITLE,
    tail=f"{_CHINESE_TITLE}|{_JAPANESE_TITLE}",
)

# Gendered suffixes of Slavic and Greek surnames.
SURNAME_ENDING = (
    r"(?<=\p{L}\p{L})(?iu:[оеё]ва?|ина?|ск(?:ий|ая)|[sc]k[ia]|ov[aá]?|eva?|ος|ου|ης|ας)"
)

# Valid letters for initials, by script.
INITIAL_ALPHABETS = (
    "abcdefghijklmnopqrstuvwxyz",
    "абвгдежзиклмнопрстуфхцчшэюя",
    "αβγδεζηθικλμνξοπρστυφχψω",
)
