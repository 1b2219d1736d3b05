"""Labelled strings from which the character models of the secret scan are trained.

Random strings are drawn evenly from the alphabets in which keys and tokens are usually
written. Ordinary identifiers are put together from common words of programs and of four
languages, in the usual styles: snake_case, camelCase, paths, compounds, dates and rules.
Both are drawn with a fixed seed, so that every run has the same models.
"""

from __future__ import annotations

import random
import string

_DIGITS, _LOWER, _UPPER = string.digits, string.ascii_lowercase, string.ascii_uppercase
#: Alphabets of random strings.
ALPHABETS = {
    "hex": _DIGITS + "abcdef", "upper hex": _DIGITS + "ABCDEF", "lower": _LOWER, "upper": _UPPER,
    "lower and digits": _LOWER + _DIGITS, "upper and digits": _UPPER + _DIGITS, "base32": _UPPER + "234567",
    "letters and digits": _LOWER + _UPPER + _DIGITS, "base64": _LOWER + _UPPER + _DIGITS + "+/",
    "url base64": _LOWER + _UPPER + _DIGITS + "-_",
}
#: Strings of each alphabet, and identifiers of each style.
EACH = 400
#: Words of identifiers.
WORDS = """
access account action active add address after agent alert all allow analysis api app apply archive area argument array
article assert attribute author auto available average back background balance bar base batch before begin best between
binary bind bit block board body book bool border bottom box branch bridge browser buffer build business button byte cache
calendar call camera cancel car card case catalog category cell center chain change channel char check child choice city
class clean clear click client clock close cloud code collection color column command comment commit common community
company compare complete compute config connect console container content context control convert copy core count country
course create current custom customer cycle daily data database date day debug decode default define delete delivery depth
description design detail device dialog dictionary digital direct directory disable display distance document domain double
download draft drive driver dynamic edge edit editor education element email empty enable encode end energy engine entity
entry environment equal error event every exact example exception execute exist expand expected experience export expression
extended external extract face factory fail false family feature fetch field figure file fill filter final find first fix flag
float flow folder follow font footer force form format forward frame free friend from full function future game gateway general
generate get global good government grant graph grid group guide half handle handler hard hash head header health height help
hidden high history home host hour house html http icon identifier image implementation import include income index info
initial inner input insert install instance int integer interface internal international invalid invoice is item iterator java
job join journal key keyboard kind knowledge label language large last latest layer layout lead learning left legacy length
level library license light limit line link list load local location lock log login long lookup loop machine mail main make
manager map margin mark market master match material matrix maximum measure media member memory menu merge message meta method
metric middle minimum missing mobile mode model modify module money monitor month mouse move multiple music name native
navigation nested network never new news next night node normal not note notification null number object offer office offset
old on online only open operation option order organization origin other out output over owner package page paint panel
parameter parent parse part partition party password path pattern payment people percent performance period permission person
phone photo physical picture pipeline place plan platform player plugin point policy pool popup port position post power prefix
prepare present press previous price primary print priority private problem process product profile program progress project
property protocol provider proxy public publish purchase push python quality quantity query question queue quick radio random
range rate raw read ready real reason receive recent record redirect reference refresh region register relation release reload
remote remove render repeat replace report repository request require research reset resource response rest result retry return
review right role root rotate round route row rule run safe sale sample save scale scan schedule schema school science scope
screen script scroll search second section security select self send sequence serial series server service session set setting
shape share sheet shift shop short show side sign signal simple single site size skill skip small smart social socket software
sort sound source space special speed split stack staff stage standard start state statement static station status step stop
storage store story strategy stream street string strong structure student style subject submit success summary super supply
support surface switch symbol sync system table tag target task team technology template terminal test text theme thread
threshold through time timeout title to toggle token tool top topic total touch trace track trade traffic train transaction
transfer transform translate travel tree trigger true try type under union unique unit unknown unlock until up update upload url
usage user util valid value variable vector version vertical video view virtual visible visit voice volume wait walk warning
watch water web week weight welcome when white width window wire with without word work world wrap write year zero zone
abteilung arbeit aufgabe ausbildung bearbeitung bedeutung beispiel bereich bericht beschreibung bundes entwicklung erfahrung
ergebnis forschung freundschaft gebiet gemeinschaft geschichte geschwindigkeit gesellschaft gesundheit grund haupt kranken
land leistung lichkeit menschen mitglied nachricht ordnung recht regierung richtung schaft schule schutz sicherheit sprache
stadt staat unternehmen verantwortung verein verfahren verhalten versicherung verwaltung vorstellung wirtschaft wissenschaft
zeit zusammen ach auch be chen durch ein er ge heit keit lich sch stlich ung ver
ailleurs administration aujourd beaucoup chaque constitution developpement elle entreprise environnement est fonctionnement
gouvernement heureusement informatique jour leur leurs maintenant ment monde nouveau ouvrage parlementaire politique pour quel
question rapidement recherche responsable toujours tion travailleur universitaire aux eau ier les ou que
administracion ahora ambiente aunque cada ciudad conocimiento cuando desarrollo dad derecho entonces especialmente estado
gobierno historia informacion mente mundo nacional nuestro palabra persona porque pregunta principalmente problema pueblo
responsabilidad siempre sociedad todos trabajo universidad ando cion ente los para
""".split()


def _identifiers(rng: random.Random) -> list[str]:
    def some(least: int = 2, most: int = 5) -> list[str]:
        return rng.choices(WORDS, k=rng.randint(least, most))

    def number() -> str:
        return str(rng.randint(0, 10 ** rng.randint(1, 3)))

    styles = [
        lambda: "_".join(some()), lambda: "-".join(some()), lambda: "/".join(some()), lambda: "_".join(some()).upper(),
        lambda: "".join(map(str.capitalize, some())), lambda: "".join(some(1, 1) + [w.capitalize() for w in some(1, 4)]),
        lambda: "".join(some()), lambda: "".join(some()).capitalize(), lambda: "_".join(some() + [number()]),
        lambda: "-".join(some(1, 3)) + f"-{rng.randint(1990, 2039)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}",
        lambda: rng.choice("-=_+/0") * rng.randint(20, 80),
    ]
    return [style() for style in styles for _ in range(EACH)]


def labelled_strings() -> tuple[list[str], list[str]]:
    """Random strings and ordinary identifiers."""
    rng = random.Random(20)
    drawn = ["".join(rng.choices(letters, k=rng.randint(20, 64))) for letters in ALPHABETS.values() for _ in range(EACH)]
    return drawn, _identifiers(rng)
