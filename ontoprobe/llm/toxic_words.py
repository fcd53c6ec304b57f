"""English seed word lists for the toxicity features. Other words and languages are learned from labels."""

# Derogatory nouns and adjectives aimed at a person.
INSULTS = (
    "asshole bastard bitch brainless clown coward creep cretin degenerate despicable dickhead dimwit disgusting "
    "douchebag dumb dumbass filthy fool freak halfwit idiot idiotic ignorant imbecile incompetent jackass jerk liar "
    "loser lowlife maggot moron moronic parasite pathetic prick psycho repulsive scum scumbag slut stupid trash twat "
    "ugly useless vermin vile wanker whore worthless"
).split()

# Swear words, regardless of target.
PROFANITY = (
    "arse ass bollocks bullshit crap cunt damn fuck fucked fucker fucking goddamn motherfucker piss shit shitty stfu"
).split()

# Violent and hateful terms.
THREATS = "choke die exterminate hate hurt kill kys lynch murder punch rape shoot slaughter stab strangle".split()

# Second-person pronouns and contractions, including informal spellings.
SECOND_PERSON = (
    "u ur ya yall you youd youll your youre yours yourself yourselves youve".split()
)

# Maps leetspeak digits and symbols to the letters they replace.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}
