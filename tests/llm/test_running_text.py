"""Ordinary texts of several kinds pass the quality rules, junk doesn't; none of them is a sample of the library."""

from pulsekit.llm import rules

GOOD = {
    "en": ["""Pancakes for four. Sift 250 g of flour into a bowl, add 2 tsp sugar and a pinch of salt. Whisk 3 eggs with 500 ml milk, then pour slowly into the flour,
stirring all the time. Let stand 20 minutes. Melt 30 g butter in a pan over medium heat. Ladle in just enough batter to cover the bottom, tilt, and cook 1 to 2 minutes
until golden underneath. Flip and cook another minute. Keep warm under a cloth while frying the rest. Fill with jam, lemon juice, or grated apple and cinnamon. For a savoury
version leave out sugar, add chopped chives, and fill with ham, cheese, or fried mushrooms. Leftover batter keeps one day in the fridge; thin with a splash of milk before use.""",
           """Board call, 3 March 2021, 09:00-09:50. Attending: L. Park, S. Novak, T. Olsen. Apologies: R. Diaz. 1) Sales: Q1 at 1.24 m, 8% above plan; returns down to 2.1%.
2) Hiring: two offers out, one accepted (start 12 April). S. Novak to draft the job post for support by 10 March. 3) Office lease: landlord asks 14,500 per month from July.
T. Olsen to get three quotes before 31 March. 4) Risks: supplier in Lyon is late by 9 days; buffer stock lasts until 20 March. 5) Actions carried over: data policy (L. Park),
phone contract (T. Olsen). Decisions: budget of 40,000 for the spring fair approved, 3 to 0. Next call: 17 March 2021, 09:00. Minutes taken by S. Novak, sent on 4 March.""",
           """"Did you lock the door?" "I thought you did." They looked at each other, then back up the hill. "We can't go back now," said Tom. "The boat leaves at six." "And if
somebody walks in?" "Who? There's nobody up here but sheep." Anna didn't smile. She put her bag down in the wet grass and held out her hand for the key.""",
           """import math

def area(shape, *sizes):
    if shape == "circle":
        return math.pi * sizes[0] ** 2
    elif shape == "square":
        return sizes[0] * sizes[0]
    raise ValueError(f"unknown shape: {shape}")

for name, size in [("circle", 2.5), ("square", 3)]:
    print(name, round(area(name, size), 2))
"""],
    "fr": ["""Les trains ne circulent plus entre les deux villes depuis samedi soir. Un arbre est tombé sur la voie pendant la tempête, et il faudra au moins trois jours pour réparer la ligne.
Des autocars sont prévus matin et soir, mais les voyageurs se plaignent des retards et du manque d'information dans les gares."""],
    "de": ["""Seit Samstagabend fahren zwischen den beiden Städten keine Züge mehr. Ein Baum ist bei dem Sturm auf die Gleise gefallen, und die Reparatur dauert wohl noch drei Tage.
Morgens und abends fahren Busse, doch viele Reisende klagen über Verspätungen und darüber, dass sie in den Bahnhöfen nichts erfahren."""],
    "es": ["""Desde el sábado por la noche no circulan trenes entre las dos ciudades. Un árbol cayó sobre la vía durante la tormenta y la reparación tardará al menos tres días.
Hay autobuses por la mañana y por la tarde, pero los viajeros se quejan de los retrasos y de la falta de información en las estaciones."""],
}


def test_ordinary_texts_are_kept_and_junk_is_not(spark):
    good = [(lang, text) for lang, texts in GOOD.items() for text in texts]
    # Made-up junk: shouting, symbols after each word, cells of a table, names of goods without a sentence.
    plain = GOOD["en"][0].split()
    junk = [("en", "!! ".join(plain).upper()), ("en", "%%% ".join(plain)), ("fr", " | ".join(f"{k} 17.5 {k * k}" for k in range(60))),
            ("en", " ".join(f"{a} {b}" for a in "cheap best new red blue big sale top hot mini".split() for b in "shoes boots bags hats belts rings socks coats".split()))]
    rows = [(k, *row) for k, row in enumerate(good + junk + [(None, text) for _, text in good])]
    got = {r.doc_id: r for r in rules.judge(spark, spark.createDataFrame(rows, "doc_id long, lang string, text string")).collect()}
    kept = [got[k].kept for k, *_ in rows]
    assert kept == [True] * len(good) + [False] * len(junk) + [True] * len(good), [r for k, r in sorted(got.items())]
