"""Signature rules of licence statements.

One rule a line: ``label | priority | keyword | pattern``. Patterns are
matched against words in lower case joined by single spaces, without
punctuation ("Apache-2.0" reads "apache 2 0"), and begin and end at words.
The keyword is a plain string that every match contains. Priority 3 is an
explicit grant or the licence's own wording, 2 its name, 1 a mention.
"""

RULES = """
apache-2.0 | 3 | apache | licensed under (the )?apache license version 2 0
apache-2.0 | 3 | apache | (released|distributed|available|provided) under (the )?(terms of )?(the )?apache license (version )?2 0
apache-2.0 | 3 | apache | spdx license identifier apache 2 0
apache-2.0 | 3 | apache | (http|https) www apache org licenses license 2 0
apache-2.0 | 2 | apache | apache (software )?license (version |v)?2( 0)?
apache-2.0 | 2 | apache | apache 2( 0)? license
apache-1.1 | 3 | apache | apache software license version 1 1
apache-1.1 | 3 | apache | spdx license identifier apache 1 1
apache-1.0 | 3 | apache | apache software license version 1 0
apache | 1 | apache | apache (software )?license
mit | 3 | mit | (released|licensed|distributed|available|provided) under (the )?(terms of )?(the )?mit license
mit | 3 | mit | spdx license identifier mit
mit | 3 | permission | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | 3 | mit | opensource org licenses mit( license php)?
mit | 2 | mit | (the )?mit( x11| expat)? licen[cs]e
mit | 1 | mit | mit licen[cs]ed
mit-0 | 3 | mit | spdx license identifier mit 0
mit-0 | 2 | mit | mit no attribution
x11 | 3 | x11 | spdx license identifier x11
x11 | 2 | x11 | x11 license
isc | 3 | isc | spdx license identifier isc
isc | 3 | isc | (released|licensed|distributed|available) under (the )?(terms of )?(the )?isc license
isc | 3 | permission | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc | 2 | isc | isc license
0bsd | 3 | 0bsd | spdx license identifier 0bsd
0bsd | 2 | bsd | (zero clause bsd|bsd zero clause) license
bsd-2-clause | 3 | bsd | spdx license identifier bsd 2 clause
bsd-2-clause | 2 | bsd | (bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd) license
bsd-3-clause | 3 | bsd | spdx license identifier bsd 3 clause
bsd-3-clause | 2 | bsd | (bsd 3 clause|3 clause bsd|three clause bsd|new bsd|revised bsd|modified bsd) license
bsd-3-clause | 3 | endorse | neither the name of .{1,120}? nor the names of its contributors may be used to endorse or promote products
bsd-4-clause | 3 | bsd | spdx license identifier bsd 4 clause
bsd-4-clause | 2 | bsd | (bsd 4 clause|4 clause bsd|original bsd) license
bsd-4-clause | 3 | advertising | all advertising materials mentioning features or use of this software must display
bsd | 3 | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd | 1 | bsd | bsd (style )?licen[cs]ed?
gpl-2.0 | 3 | gpl | spdx license identifier gpl 2 0( only| or later)?
gpl-2.0 | 3 | general public | (gnu )?general public license (as published by the free software foundation )?(either )?version 2( 0)?
gpl-2.0 | 2 | gpl | (gnu )?gpl ?v?(ersion )?2( 0)?
gpl-2.0 | 2 | gplv2 | gplv2( 0)?
gpl-3.0 | 3 | gpl | spdx license identifier gpl 3 0( only| or later)?
gpl-3.0 | 3 | general public | (licensed under (the )?)?(gnu )?general public license (as published by the free software foundation )?(either )?version 3( 0)?
gpl-3.0 | 2 | gpl | (gnu )?gpl ?v?(ersion )?3( 0)?
gpl-3.0 | 2 | gplv3 | gplv3( 0)?
gpl | 3 | free software | this program is free software you can redistribute it and or modify it under the terms of the gnu general public license
gpl | 2 | general public | (gnu )?general public licen[cs]e
gpl | 2 | gnu | www gnu org licenses gpl( html| txt)?
gpl | 1 | gpl | gpl (licensed|license|compatible)
lgpl-2.1 | 3 | lgpl | spdx license identifier lgpl 2 1( only| or later)?
lgpl-2.1 | 3 | lesser general | (gnu )?lesser general public license (as published by the free software foundation )?(either )?version 2 1
lgpl-2.1 | 2 | lgpl | lgpl ?v?2 1
lgpl-3.0 | 3 | lgpl | spdx license identifier lgpl 3 0( only| or later)?
lgpl-3.0 | 3 | lesser general | (gnu )?lesser general public license (as published by the free software foundation )?(either )?version 3( 0)?
lgpl-3.0 | 2 | lgpl | lgpl ?v?3( 0)?
lgpl | 2 | general public | (gnu )?(lesser|library) general public licen[cs]e
agpl-3.0 | 3 | agpl | spdx license identifier agpl 3 0( only| or later)?
agpl-3.0 | 3 | affero | (gnu )?affero general public license (as published by the free software foundation )?(either )?version 3( 0)?
agpl-3.0 | 2 | agpl | agpl ?v?3( 0)?
agpl | 2 | affero | (gnu )?affero general public licen[cs]e
gfdl | 3 | gfdl | spdx license identifier gfdl 1 [123]( only| or later)?
gfdl | 3 | free documentation | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
gfdl | 2 | free documentation | (gnu )?free documentation licen[cs]e
mpl-2.0 | 3 | mpl | spdx license identifier mpl 2 0
mpl-2.0 | 3 | mozilla | (this source code form is )?subject to the terms of the mozilla public license v 2 0
mpl-2.0 | 2 | mozilla | mozilla public license (version |v )?2( 0)?
mpl-1.1 | 3 | mpl | spdx license identifier mpl 1 1
mpl-1.1 | 2 | mozilla | mozilla public license (version |v )?1 1
mpl | 1 | mozilla | mozilla public licen[cs]e
epl-1.0 | 3 | epl | spdx license identifier epl 1 0
epl-1.0 | 2 | eclipse | eclipse public license (version |v )?1 0
epl-2.0 | 3 | epl | spdx license identifier epl 2 0
epl-2.0 | 2 | eclipse | eclipse public license (version |v )?2( 0)?
epl | 1 | eclipse | eclipse public licen[cs]e
edl-1.0 | 2 | eclipse | eclipse distribution license (version |v )?1 0
cddl-1.0 | 3 | cddl | spdx license identifier cddl 1 0
cddl-1.1 | 3 | cddl | spdx license identifier cddl 1 1
cddl | 2 | common development | common development and distribution licen[cs]e
cpl-1.0 | 2 | common public | common public license (version |v )?1 0
ipl-1.0 | 2 | ibm public | ibm public license (version |v )?1 0
eupl-1.2 | 3 | eupl | spdx license identifier eupl 1 2
eupl | 2 | european union | european union public licen[cs]e
eupl | 1 | eupl | eupl (version |v )?1 [0-2]
artistic-1.0 | 3 | artistic | spdx license identifier artistic 1 0
artistic-2.0 | 3 | artistic | spdx license identifier artistic 2 0
artistic-2.0 | 2 | artistic | artistic license (version |v )?2( 0)?
artistic | 1 | artistic | artistic licen[cs]e
perl | 3 | perl | (under|on) the same terms as perl( itself)?
bsl-1.0 | 3 | bsl | spdx license identifier bsl 1 0
bsl-1.0 | 2 | boost | boost software license( version 1 0)?
busl-1.1 | 3 | busl | spdx license identifier busl 1 1
busl-1.1 | 2 | business source | business source license( 1 1)?
elastic-2.0 | 3 | elastic | spdx license identifier elastic 2 0
elastic-2.0 | 2 | elastic | elastic license( 2 0)?
sspl-1.0 | 3 | sspl | spdx license identifier sspl 1 0
sspl-1.0 | 2 | server side | server side public licen[cs]e
unlicense | 3 | unlicense | spdx license identifier unlicense
unlicense | 3 | unencumbered | this is free and unencumbered software released into the public domain
unlicense | 2 | unlicense | (the )?unlicense
wtfpl | 3 | wtfpl | spdx license identifier wtfpl
wtfpl | 2 | wtfpl | wtfpl( version 2)?
zlib | 3 | zlib | spdx license identifier zlib
zlib | 2 | zlib | zlib( libpng)? license
zlib | 3 | altered source | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
libpng | 2 | libpng | libpng license( version 2)?
openssl | 3 | openssl | spdx license identifier openssl
openssl | 2 | openssl | openssl license
python-2.0 | 3 | python | spdx license identifier python 2 0
python-2.0 | 2 | python | python software foundation license( version 2)?
python-2.0 | 2 | psf | psf license( version 2)?
php-3.01 | 3 | php | spdx license identifier php 3 01
php-3.01 | 2 | php | php license( version 3 01)?
ruby | 3 | ruby | spdx license identifier ruby
ruby | 2 | ruby | ruby licen[cs]e
postgresql | 3 | postgresql | spdx license identifier postgresql
postgresql | 2 | postgresql | postgresql licen[cs]e
ncsa | 3 | ncsa | spdx license identifier ncsa
ncsa | 2 | ncsa | (university of illinois )?ncsa open source license
afl-3.0 | 3 | afl | spdx license identifier afl 3 0
afl-3.0 | 2 | academic free | academic free license( version 3 0| v 3 0)?
osl-3.0 | 3 | osl | spdx license identifier osl 3 0
osl-3.0 | 2 | open software | open software license( version 3 0| v 3 0)?
ecl-2.0 | 3 | ecl | spdx license identifier ecl 2 0
ecl-2.0 | 2 | educational community | educational community license( version 2 0)?
ms-pl | 3 | ms pl | spdx license identifier ms pl
ms-pl | 2 | microsoft | microsoft public licen[cs]e
ms-rl | 3 | ms rl | spdx license identifier ms rl
ms-rl | 2 | microsoft | microsoft reciprocal licen[cs]e
ofl-1.1 | 3 | ofl | spdx license identifier ofl 1 1
ofl-1.1 | 2 | open font | (sil )?open font license( version 1 1)?
ofl-1.1 | 1 | ofl | sil ofl( 1 1)?
lppl-1.3c | 3 | lppl | spdx license identifier lppl 1 3c
lppl | 2 | latex project | latex project public licen[cs]e
w3c | 3 | w3c | spdx license identifier w3c
w3c | 2 | w3c | w3c software (notice and )?license
vim | 2 | vim | vim licen[cs]e
curl | 3 | curl | spdx license identifier curl
hpnd | 3 | hpnd | spdx license identifier hpnd
hpnd | 2 | historical permission | historical permission notice and disclaimer
upl-1.0 | 3 | upl | spdx license identifier upl 1 0
upl-1.0 | 2 | universal permissive | universal permissive license( version 1 0| v 1 0)?
mulanpsl-2.0 | 3 | mulan | spdx license identifier mulanpsl 2 0
mulanpsl-2.0 | 2 | mulan | mulan (psl|permissive software license) (version |v)?2
cecill-2.1 | 3 | cecill | spdx license identifier cecill 2 1
cecill | 2 | cecill | (licence|license) cecill( [bc])?|cecill( [bc])? (licence|license)
blueoak-1.0.0 | 3 | blueoak | spdx license identifier blueoak 1 0 0
blueoak-1.0.0 | 2 | blue oak | blue oak model license( 1 0 0)?
ijg | 2 | jpeg group | (the )?independent jpeg group s software
beerware | 2 | beer | (the )?beer ?ware license
json | 3 | good not evil | the software shall be used for good not evil
cc0-1.0 | 3 | cc0 | spdx license identifier cc0 1 0
cc0-1.0 | 3 | creativecommons | creativecommons org publicdomain zero 1 0
cc0-1.0 | 2 | cc0 | cc0( 1 0)?( universal)?
cc0-1.0 | 2 | creative commons | creative commons zero( v?1 0)?( universal)?
cc-pdm-1.0 | 3 | creativecommons | creativecommons org publicdomain mark 1 0
cc-by-1.0 | 3 | cc by | (spdx license identifier |licensed under )?cc by 1 0
cc-by-2.0 | 3 | cc by | (spdx license identifier |licensed under )?cc by 2 0
cc-by-2.5 | 3 | cc by | (spdx license identifier |licensed under )?cc by 2 5
cc-by-3.0 | 3 | cc by | (spdx license identifier |licensed under )?cc by 3 0
cc-by-4.0 | 3 | cc by | (spdx license identifier |licensed under )?cc by 4 0
cc-by-4.0 | 3 | creative commons | creative commons attribution 4 0( international)?( public)?( license)?
cc-by-3.0 | 3 | creative commons | creative commons attribution 3 0( unported)?( license)?
cc-by-4.0 | 3 | creativecommons | creativecommons org licenses by 4 0
cc-by-3.0 | 3 | creativecommons | creativecommons org licenses by 3 0
cc-by-sa-1.0 | 3 | cc by | (spdx license identifier |licensed under )?cc by sa 1 0
cc-by-sa-2.0 | 3 | cc by | (spdx license identifier |licensed under )?cc by sa 2 0
cc-by-sa-2.5 | 3 | cc by | (spdx license identifier |licensed under )?cc by sa 2 5
cc-by-sa-3.0 | 3 | cc by | (spdx license identifier |licensed under )?cc by sa 3 0
cc-by-sa-4.0 | 3 | cc by | (spdx license identifier |licensed under )?cc by sa 4 0
cc-by-sa-3.0 | 3 | creativecommons | creativecommons org licenses by sa 3 0
cc-by-sa-4.0 | 3 | creativecommons | creativecommons org licenses by sa 4 0
cc-by-sa | 2 | creative commons | creative commons attribution share ?alike( [234] [05])?( license)?
cc-by-nc-2.0 | 3 | cc by | (spdx license identifier |licensed under )?cc by nc 2 0
cc-by-nc-3.0 | 3 | cc by | (spdx license identifier |licensed under )?cc by nc 3 0
cc-by-nc-4.0 | 3 | cc by | (spdx license identifier |licensed under )?cc by nc 4 0
cc-by-nc-4.0 | 3 | creativecommons | creativecommons org licenses by nc 4 0
cc-by-nc | 2 | creative commons | creative commons attribution non ?commercial( [234] [05])?( international)?( license)?
cc-by-nd-3.0 | 3 | cc by | (spdx license identifier |licensed under )?cc by nd 3 0
cc-by-nd-4.0 | 3 | cc by | (spdx license identifier |licensed under )?cc by nd 4 0
cc-by-nd-4.0 | 3 | creativecommons | creativecommons org licenses by nd 4 0
cc-by-nd | 2 | creative commons | creative commons attribution no ?deriv(ative)?s( works)?( [234] [05])?( license)?
cc-by-nc-sa-3.0 | 3 | cc by | (spdx license identifier |licensed under )?cc by nc sa 3 0
cc-by-nc-sa-4.0 | 3 | cc by | (spdx license identifier |licensed under )?cc by nc sa 4 0
cc-by-nc-sa-4.0 | 3 | creativecommons | creativecommons org licenses by nc sa 4 0
cc-by-nc-sa | 2 | creative commons | creative commons attribution non ?commercial share ?alike( [234] [05])?( international)?( license)?
cc-by-nc-nd-3.0 | 3 | cc by | (spdx license identifier |licensed under )?cc by nc nd 3 0
cc-by-nc-nd-4.0 | 3 | cc by | (spdx license identifier |licensed under )?cc by nc nd 4 0
cc-by-nc-nd-4.0 | 3 | creativecommons | creativecommons org licenses by nc nd 4 0
cc-by-nc-nd | 2 | creative commons | creative commons attribution non ?commercial no ?deriv(ative)?s( [234] [05])?( international)?( license)?
cc | 1 | creative commons | creative commons( attribution)?( license)?
odbl-1.0 | 3 | odbl | spdx license identifier odbl 1 0
odbl-1.0 | 2 | open database | open database licen[cs]e
odc-by-1.0 | 3 | odc | spdx license identifier odc by 1 0
odc-by-1.0 | 2 | open data commons | open data commons attribution licen[cs]e
pddl-1.0 | 3 | pddl | spdx license identifier pddl 1 0
pddl-1.0 | 2 | public domain dedication | public domain dedication and licen[cs]e
ogl-uk-3.0 | 3 | ogl | spdx license identifier ogl uk 3 0
ogl-uk-3.0 | 2 | open government | open government licen[cs]e( v3 0| version 3)?
etalab-2.0 | 2 | etalab | licence ouverte( 2 0)? etalab|etalab open license( 2 0)?
dl-de-by-2.0 | 2 | datenlizenz | datenlizenz deutschland namensnennung( version)? 2 0
openrail | 2 | openrail | (creativeml |bigscience )?openrail( [mds]+)?( license)?
llama-community | 2 | community license | llama( [234])?( [0-9])? community license( agreement)?
public-domain | 3 | public domain | (released|placed|dedicated|donated) (in|into|to) the public domain
public-domain | 2 | public domain | (this work is )?in the public domain
public-domain | 2 | gemeinfrei | (dieses werk ist )?gemeinfrei
public-domain | 2 | domaine public | (cette œuvre est )?dans le domaine public
public-domain | 2 | dominio público | (esta obra es )?de dominio público
proprietary | 3 | confidential | (this (document|software) is )?proprietary and confidential
proprietary | 3 | unauthori | unauthori[sz]ed (copying|reproduction|distribution|use) (of this .{1,60}? )?is (strictly )?prohibited
proprietary | 3 | written permission | (no part of this .{1,80}?|may not be reproduced .{0,80}?) without (the )?(prior )?(express )?written permission
proprietary | 2 | end user | end user license agreement
non-commercial | 2 | non commercial | (for )?non commercial (use|purposes) only
non-commercial | 2 | noncommercial | (for )?noncommercial (use|purposes) only
non-commercial | 2 | research | for research( and (academic|research))? (use|purposes) only
non-commercial | 2 | academic | for academic( and (academic|research))? (use|purposes) only
no-derivatives | 1 | derivative | no derivative works( are)?( allowed| permitted)?
reserved | 2 | reserved | all rights (are )?reserved( by .{1,40}? )?
reserved | 2 | reservados | todos los derechos reservados
reserved | 2 | réservés | tous droits réservés
reserved | 2 | vorbehalten | alle rechte vorbehalten
reserved | 1 | reserved | some rights reserved
copyright | 1 | copyright | copyright (c )?(19|20)[0-9]{2}( (19|20)[0-9]{2})?
"""
