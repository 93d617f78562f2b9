"""Given names and titles for detecting person names, and syllables for generating surrogates."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Script:
    """Common given names and name generation rules for one writing system.

    ``female_family_ending`` is a regex, used for scripts with gendered family names. Lists are
    stored as whitespace-separated strings.
    """

    female: str
    male: str
    consonants: str
    vowels: str
    female_endings: str
    male_endings: str
    family_endings: str
    female_family_endings: str = ""
    female_family_ending: str | None = None


SCRIPTS = {
    "Latin": Script(
        female="""
            Alice Amanda Anna Barbara Camille Carmen Catherine Claudia Elizabeth Emily Emma Fatima
            Françoise Giulia Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa
            Lucía Margaret Maria María Marie Mary Monika Nancy Olivia Patricia Priya Sabine Sarah
            Sophie Susan Ursula
        """,
        male="""
            Ahmed Alejandro Alexander Andrew Anthony Antonio Brian Carlos Charles Christopher Daniel
            David François George Giuseppe Jacques James Javier John José Joseph Juan Jürgen Kevin
            Klaus Luis Matthew Michael Miguel Mohammed Paul Pedro Peter Philippe Pierre Richard
            Robert Thomas William Wolfgang
        """,
        consonants="bdfgklmnprstv",
        vowels="aeiou",
        female_endings="lina rissa nella vanna letta",
        male_endings="nardo berto mund rick nald",
        family_endings="son ley ford mann berg ton rez",
    ),
    "Cyrillic": Script(
        female="Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
        male="Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Пётр Сергей",
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
        female_endings="слава мила лина нида",
        male_endings="слав мир полк дим",
        family_endings="нов лев кин ров",
        female_family_endings="нова лева кина рова",
        female_family_ending="[ая]$",
    ),
    "Greek": Script(
        female="Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
        male="Γεώργιος Γιάννης Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος",
        consonants="βγδθκλμνπρτφ",
        vowels="αειο",
        female_endings="νίκη δώρα λένη",
        male_endings="κλής δωρός νίκος",
        family_endings="πουλος δάκης νίδης",
        female_family_endings="πούλου δάκη νίδου",
        female_family_ending="[^ςσ]$",
    ),
}

GIVEN_NAMES = [
    name for s in SCRIPTS.values() for name in f"{s.female} {s.male}".split()
]
GENDERED_TITLES = {
    "female": "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra".split(),
    "male": "Mr Herr Monsieur Señor".split(),
}
ACADEMIC_TITLES = ["Dr", "Prof"]
TITLES = [*GENDERED_TITLES["female"], *GENDERED_TITLES["male"], *ACADEMIC_TITLES]
