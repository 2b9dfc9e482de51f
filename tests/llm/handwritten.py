"""Hand-written, hand-labelled PII examples. All people, accounts and credentials are fictitious."""

import re

_ANNOTATED_TEXT = """
Please send the invoice to [name:Helena Lindqvist] before Friday. [name:Lindqvist] will sign it.
The report was reviewed by [name:Tomasz Wisniewski] and approved on Monday.
Hi [name:Farah], the meeting has moved to the Main Building. Best regards, [name:Oliver]
[name:Mateo Fernandez] joined the company in March. Colleagues describe [name:Fernandez] as calm.
According to Prof. [name:Adeyemi], the results hold. Later [name:Adeyemy] was misspelt in print.
I spoke with [name:Yuki Nakamura] yesterday about the New York office.
Our landlord, Mrs. [name:Whitcombe], lives upstairs, and the [name:Whitcombes] own the garden.
[name:Irina Sokolova] was born in Omsk and now teaches at Leeds University.
Sehr geehrter Herr [name:Baumgartner], Ihre Rechnung liegt bei. Viele Grüße aus Berlin.
Bonjour Madame [name:Rousseau], votre colis est arrivé à Lyon.
The patient, [name:George Abbott], reported mild pain. [name:Abbott] was sent home.
Thanks to [name:Deepak Krishnan] for the patch, and to everyone on the mailing list.
[name:Nomvula Dlamini] said the bridge would reopen. Nobody believed [name:Dlamini].
Could you call [name:Sam Whitaker] and tell him the shipment is late?
The goal was scored by [name:Kwame Boateng] in the last minute.
Signed: [name:Lucia Moretti], on behalf of the Regional Council.
My name is [name:Bao] and I would like to cancel my order.
Witnesses saw [name:Anders Halvorsen] leave at noon. [name:HALVORSEN] denies it.
[name:Chidi] forgot the keys again.
Our new neighbours are [name:Rachel Goldberg] and [name:Omar Haddad].
Set db_password=[secret:Tr0ub4dor3] in the file, and never print [secret:Tr0ub4dor3] in a log.
The wifi password is [secret:sunflower2019] if you need it.
passphrase: [secret:purplemonkeydishwasher]
curl -H "Authorization: Bearer [secret:eyJhbGciOiJub25lIn0e30x9fQ]" fails with a timeout.
export API_KEY="[secret:b7c1e09a44d2f6b83a5c]" and run the script again.
Someone pushed [secret:ghp_0000madeup0000madeup0000madeup0000] to the public branch.
Your account number is [account:48213377], and [account:48213377] appears on every statement.
Log in as user [account:mkeller88] and open the settings page.
Passport no. [account:X4410927] expires next June.
SSN: [account:000-12-3456] was typed into the wrong field.
Hello Kitty toys sold well at the Spring Fair.
The library is called Apache Arrow, and Arrow works well with Pandas.
Dear Customer, thank you for shopping at Green Valley Market.
The Federal Reserve said rates would rise. Wall Street had expected that.
We flew from San Francisco to Buenos Aires with Delta Airlines.
Press Control Shift to open Developer Tools in the browser.
The password is stored as a hash, and the key point is that it never leaves the server.
Hi Team, the Quarterly Planning session starts at ten.
Commit 4be1f09c2d77 fixed the build, as release 2024 notes explain.
The Hudson River and Jackson Square are both worth a visit.
A project named Blue Horizon won the Innovation Award.
Thanks Everyone for coming to the Annual General Meeting.
"""


def parse_labelled_texts() -> list[tuple[str, set[tuple[str, int, int]]]]:
    """Return each text with its annotations stripped, plus its ``(kind, start, end)`` spans."""
    examples = []
    for line in _ANNOTATED_TEXT.strip().split("\n"):
        spans = set()
        while match := re.search(r"\[(\w+):(.*?)\]", line):
            spans.add((match[1], match.start(), match.start() + len(match[2])))
            line = line[: match.start()] + match[2] + line[match.end() :]
        examples.append((line, spans))
    return examples
