"""Seed lexicon for the clause grammar.

Terms are split at apostrophes, so "isn" matches "isn't". Additional insults, in any language, are learned from labels.
"""

from __future__ import annotations

from quayside.llm.clause_grammar import Symbol

# English, German, French and Spanish insults, keyed by the confidence that the term is used as an insult.
INSULTS = {
    0.9: """
        asshole assholes bastard bastards bitch cretin dumbass halfwit idiot idiots imbecile imbeciles lowlife moron
        morons scum scumbag scumbags
        abschaum arschloch dummkopf trottel
        abruti connard crétin imbécile salaud
        estúpido gilipollas idiota imbécil pendejo
    """,
    0.75: "brainless disgusting dumb idiotic jerk loser losers moronic pathetic stupid vermin worthless",
    0.5: "clown coward creep filthy fool freak garbage liar pig trash ugly useless vile",
}

# Terms for the remaining token classes, in the same languages.
FUNCTION_WORDS = {
    Symbol.VIOLENCE: "choke hurt kill lynch murder punch shoot slaughter stab strangle torture töte tuer matar",
    Symbol.INTENT: "going gonna ll shall should wanna want will werde vais voy",
    Symbol.TARGET: "he her him she them they ya you your yourself yourselves dich dir euch toi vous eres usted",
    Symbol.NEGATION: """
        ain aren cannot didn doesn don isn never nobody not wasn weren won wouldn kein keine niemals jamais nunca
    """,
    Symbol.REPORTING: "called claimed posted quoted said says shouted told wrote yelled sagte schrieb disait dijo",
    Symbol.PAUSE: "although because but however aber mais pero",
}

# Punctuation recognized by the grammar.
PUNCTUATION_MARKS = {Symbol.QUOTE: '"', Symbol.PAUSE: ",;:", Symbol.STOP: ".!?\n"}
