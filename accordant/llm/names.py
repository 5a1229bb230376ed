"""Common given names by script and gender, plus stems and suffixes for generating synthetic family names."""

from collections.abc import Mapping
from typing import NamedTuple


class NameStyle(NamedTuple):
    """Name data for one script. Lists are space-separated strings, and mappings are keyed by gender."""

    given_names: Mapping[str, str]
    family_stems: str
    family_endings: Mapping[str, str]
    # Regex for female family name suffixes, where they differ from male ones.
    female_ending: str = "(?!)"


TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sra Господин Госпожа Κύριος Κυρία"

_LATIN_ENDINGS = (
    "by croft dale den field ford ham ley more ridge stead ton well wick worth"
)

# Keyed by Unicode script name. The first style is the fallback for unlisted scripts.
NAME_STYLES = {
    "Latin": NameStyle(
        {
            "female": (
                "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Hannah Isabel Jane Julia "
                "Jennifer Jessica Laura Linda Lucia Maria Marie Mary Monika Olivia Patricia Priya Sarah Sophie Susan"
            ),
            "male": (
                "Ahmed Andrew Antonio Bob Carlos Charles Daniel David Diego George Jacques James John José Joseph Juan "
                "Klaus Luis Matthew Michael Miguel Paul Peter Pierre Rahul Richard Robert Stefan Thomas William"
            ),
        },
        "ash bar black brad brook carl clay crane fair glen hart haw kings lang mar mill nor oak red stan thorn whit",
        {"female": _LATIN_ENDINGS, "male": _LATIN_ENDINGS},
    ),
    "Cyrillic": NameStyle(
        {
            "female": "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Оксана Ольга Светлана Татьяна Юлия",
            "male": "Александр Алексей Андрей Борис Виктор Дмитрий Иван Игорь Максим Михаил Николай Олег Павел Сергей",
        },
        "бел вол гор гром дуб зим кол лес мир мороз ник орл род сокол тих яр",
        {"female": "ина кова нова ова ская цева", "male": "ин ков нов ов ский цев"},
        "ова|ева|ёва|ина|ая",
    ),
    "Greek": NameStyle(
        {
            "female": "Αγγελική Άννα Βασιλική Δήμητρα Ελένη Ιωάννα Κατερίνα Μαρία Σοφία Χριστίνα",
            "male": "Ανδρέας Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Μιχάλης Νίκος Πέτρος Χρήστος",
        },
        "αλεξ αντων βλαχ γαλαν δημ θαν καρ λαμπρ μακρ μαυρ παπαδ σταυρ",
        {"female": "άκη άτου ίδου οπούλου", "male": "άκης άτος ίδης όπουλος"},
        "ου|ού|η|ή|α|ά",
    ),
}
