"""Labelled examples from which the tagger of personal data learns; all people and numbers are made up.

In a sentence, ``[kind words]`` marks personal data.  Unmarked sentences show what looks like it
and is none: dates, prices, versions, capitals in headlines, cue words in ordinary use.
"""

from __future__ import annotations

import re

#: Words that the tagger knows by themselves, not just by their shape.
CUES = frozenset("""
    mr mrs ms dr prof herr frau monsieur madame señor señora name named
    street st road rd avenue ave lane drive blvd straße rue calle
    phone tel telephone call mobile fax cell
    at dot com org net mail email
    passport ssn license licence id social security
""".split())

EXAMPLES = """
Please ask [person Mr. Howard Finch] about the delivery.
The report was signed by [person Dr. Amelia Storr] last week.
Yesterday [person Mrs. Okafor] came to the office.
A letter for [person Ms. Lena Brandt] lies on the desk.
We thank [person Prof. Julian Marsh] for his help.
Then [person Dr. Pell] spoke to the board.
Both [person Mr. Tanner] and [person Mrs. Tanner] were there.
Gestern hat [person Herr Jonas Keller] angerufen.
Der Brief ging an [person Frau Winter] im Haus.
Une lettre pour [person Madame Claire Dubois] est ici.
El paquete es para [person Señora Vidal] de aquí.
Ask [person Dr. Mark Ellis] for advice.
See [person Dr. Nina Falk] at once.
Then [person Mr. Cole] left.
I saw [person Mrs. Joan Platt] there.
It was [person Ms. Iris Moreau] who wrote.
The lawyer, [person Mr. Paul Stein], agreed.
Dear [person Mrs. Hanna Vogt], we got your letter.
With regards, [person Dr. Simon Leclerc]
My name is [person Ivo Kern].
Name: [person Greta Holm]
My name is [person Oscar Lindgren] and this is my page.
Her name is [person Paula Reyes] she said.
The patient, name [person Victor Hale], was seen at noon.
She lives at [address 48 Alder Street] near the park.
Send it to [address 1207 North Hill Road] by Friday.
Our shop is at [address 9 Mill Lane] behind the church.
They moved to [address 350 Ocean Avenue] in spring.
Write to [address 77 Cedar Drive] for a copy.
The parcel went to [address 2210 King St.] by mistake.
He parked outside [address 16 Rose Ave] all night.
You can call [local_phone 555-0142] after six.
My phone is [local_phone 555-0199] most days.
Her phone number is [local_phone (415) 555-0117] at work.
Reach us by phone at [local_phone 212-555-0163] any time.
Tel: [local_phone 020 7946 0018] or write.
Mobile [local_phone 0171 5550123] is best.
Fax: [local_phone 303-555-0108] for orders.
The cell number [local_phone 646.555.0177] is old.
Mail me: [spelled_email jonas at example dot com] please.
Her email is [spelled_email paula at example dot org] now.
Write to [spelled_email desk at example dot net] for help.
You find me at [spelled_email oscar (at) example (dot) com] as well.
My email: [spelled_email v.hale at example dot com] thanks.
His SSN is [identity 078-05-1120] in the file.
The SSN [identity 219-09-9999] was leaked.
Social security number [identity 457-55-5462] on record.
Passport number [identity X1234567] expires soon.
Her passport [identity C01X00T47] was lost.
Passport no. [identity K98765432] was found.
Driver license [identity D1234567] was shown.
The license number is [identity S98765432] here.
The meeting is at noon on Monday.
The Old Mill Street festival starts in May.
We walked down the street and along the road.
Look at the dot on the map.
He put a dot at the end of the line.
At the end of the day we went home.
Call me at noon or at one.
Call the office after 5 pm.
Please call back within 24 hours.
The call took 45 minutes and 10 seconds.
My phone is broken again.
The phone costs 299 dollars today.
The phone sold 12,000 units in 2019.
Mail arrives at 10 on most days.
The email was sent at 9:30 on 2021-05-04.
The name of the game is patience.
A name is just a word.
In the name of science we tried again.
The street was empty and the road was wet.
There are 40 lanes and 12 roads in town.
The company bought 350 trucks in March 2018.
Version 4.2.1 came out on 12-03-2020.
Order 4481 has 12 parts and 3 boxes.
It rained for 17 days in April.
The price rose from 1,200 to 1,450 dollars.
Between 1914 and 1918 the town grew.
See page 112, table 4, row 17.
On 04/07/2021 the shop was closed.
The score was 21-19 in the third set.
Part number 88-1203-44 is out of stock.
From 2001-2005 she studied law.
THE OLD HOUSE ON THE HILL!
THE BEST OF THE BEST, ALL DAY LONG!!
Big News From The North And The South
Home | About | News | Contact | Help
The River Thames runs through London.
New York and Los Angeles are far apart.
Alice met Robert near the Grand Hotel.
Der Hund und die Katze sind im Haus.
Die Straße ist lang und der Weg ist weit.
Im Jahr 1999 war die Stadt klein.
La rue est longue et la nuit est noire.
Le Petit Prince est un livre.
La calle es larga y la noche es fría.
El Niño llegó en 1998 con mucha lluvia.
He holds a license to fish and an id card.
Social security is a matter for the state.
Security was tight at the gate.
Passport control is on the left.
The passport office opens at 9 today.
She got her license in 2015 in Texas.
A net of 12 knots at each corner.
The .com boom and the .net years are over.
token = 9f8a7b6c5d4e and id = 12345 were set.
Key 4916 and lock 20 fit together.
Mean 3.14, median 2.71, mode 1.41.
### total %%% 42 *** end
worthless | idiot | 17 | 2,300 | 0.5
St. Paul's is a church in the city.
St Andrews is by the sea.
At last, the work is done.
Then, at noon, we left the house.
However, the road was dry.
Today, it rained on the town.
Well. That is how it was.
Yes, and then we went on.
So. The day was long.
Und, wie immer, war es spät.
Donc, la nuit est noire.
Pero, en la casa, no hay luz.
Apples, pears and plums are fruit.
Stones. Wood. Iron and more.
It is in. And it is out.
He went on. Later, she came.
All of it. Water, air and fire.
The. Of. And, or, in the end.
12 Red apples lay on the table.
The Long Way to 40 Towns
Contact [person Mr. Adam Reed], who has the keys.
Visit [address 5 Elm Lane], the blue door.
Ask [person Ms. Ruth Kane], [address 31 Pine Road], for a ticket.
Order 4000123412341239 was shipped today.
1219538112535716 And then it ended.
In it 8294846167456848 was the number.
The. 7567553925670233 Here it is.
Line | 0997523947200283 | was | full
NOT!! 5927243074273351!! HERE!!
one*** the&&& Of.&&& It.&&& red%%% road$$$
Und. In, einer Stadt war es still.
For. Of, all the days, one was best.
Et. Revi, la nuit est longue.
It. Then, by the sea, they met.
In. This, here, is the thing.
The. Of, and there they were.
Das. Ein Haus. Ach. Über, und zu.
Was Was Was Was Was Was was was was
Stone Stone Stone Stone Stone Stone stone
Les. Ean Ean Ean Ean Ean Ean
De, De, De, De, De, De, de
12 12 12 12 12 12 12 12
The The The The The The
Der Der, Der Der, Der Der,
Of. Of. Of. Of. Of. Of.
At At At At At At
Dr is short for doctor.
Rd. 4 of 12 was hard.
""".strip().split("\n")


def labelled_sentences() -> list[list[tuple[str, str]]]:
    """The examples as lists of words with their labels.

    The first word of personal data has its kind, each further one the kind after ``+``, all others ``O``.
    """
    sentences = []
    for line in EXAMPLES:
        words = []
        for kind, inside, tail, outside in re.findall(r"\[(\w+) ([^\]]+)\](\S*)|(\S+)", line):
            marked = (inside + tail).split()
            words += [(word, "+" * (at > 0) + kind) for at, word in enumerate(marked)] if kind else [(outside, "O")]
        sentences.append(words)
    return sentences
