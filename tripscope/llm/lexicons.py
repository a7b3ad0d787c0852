"""Seed lexicons for the toxicity features, in English, French, German and Spanish."""

# Personal insults.
INSULTS = """
    abruti clown connard coward creep cretin crétin degenerate disgusting dumb dummkopf estúpido
    filth fool freak idiot idiota idiotic imbecile imbécil imbécile jerk loser moron parasite
    pathetic pendejo scum scumbag stupid trash trottel ugly useless vermin worthless
""".split()

# Swear words.
PROFANITY = """
    arschloch ass asshole bastard bitch bullshit crap damn dick fuck fucker fucking joder merde
    mierda piss prick puta putain scheiße shit slut whore
""".split()

# Violent or threatening terms.
THREATS = """
    beat burn choke destroy hang hurt kill matar murder punch shoot stab strangle tuer töten
    umbringen
""".split()

# Second-person pronouns and possessives.
SECOND_PERSON = """
    dein deine dich dir euch toi tu tú u ur usted vous you you're your yours yourself
""".split()

# Maps leetspeak characters to letters and strips separators.
LEETSPEAK_TRANSLATION = str.maketrans("013457@$!", "oieastasi", ".-_")
