"""Signatures of licenses and copyright terms, as hand-written expressions.

Each line has a label, a kind, keywords and an expression. Expressions are matched with
whole words of a text that has been reduced to lower-case words with one space between
them: "Apache License, Version 2.0" reads "apache license version 2 0". A line is tried
only on texts that hold one of its keywords, so every match must hold one too.

Kinds, strongest first: ``grant`` (the license's own sentences), ``tag`` (identifiers
and addresses), ``name`` (the license is named) and ``hint`` (terms without a license).
Within a kind, earlier lines come first.
"""

SIGNATURES = r"""
apache-2.0      grant apache                licensed under (the )?apache license (version )?(2|v2)( 0)?
apache-2.0      grant apache                apache license version 2 0 january 2004
apache-2.0      grant apache                released under (the )?apache (license )?(version )?(2|v2)( 0)?( license)?
apache-1.1      grant apache                redistribution (.{0,400} )?the names apache (.{0,80} )?must not be used to endorse
mit             grant charge                permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit             grant mit                   (licensed|released|distributed|available) under (the )?(terms of the )?mit license
mit-0           grant mit                   mit no attribution
x11             grant consortium            except as contained in this notice the name of the x consortium shall not be used in advertising
isc             grant permission            permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted provided
0bsd            grant permission            permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted the software
bsd-4-clause    grant advertising           all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-3-clause    grant endorse               redistributions? (of|in) source (.{0,900} )?neither the names? of .{1,120} may be used to endorse or promote products
bsd-3-clause    grant bsd                   (licensed|released|distributed) under (the |a )?(3 clause|three clause|new|modified|revised) bsd license
bsd-2-clause    grant bsd                   (licensed|released|distributed) under (the |a )?(2 clause|two clause|simplified|freebsd) bsd license
bsd             grant redistributions       redistributions of source code must retain the above copyright notice this list of conditions
bsd             grant bsd                   (licensed|released|distributed) under (the |a )?bsd( style)? license
agpl-3.0        grant affero                under the terms of the gnu affero general public license as published by the free software foundation( either)? version 3
agpl-3.0        grant affero                gnu affero general public license version 3 19 november 2007
lgpl-2.1        grant lesser                under the terms of the gnu lesser general public license as published by the free software foundation( either)? version 2 1
lgpl-3.0        grant lesser                under the terms of the gnu lesser general public license as published by the free software foundation( either)? version 3
lgpl-2.0        grant library               under the terms of the gnu library general public license as published by the free software foundation( either)? version 2
lgpl-2.1        grant lesser                gnu lesser general public license version 2 1 february 1999
lgpl-3.0        grant lesser                gnu lesser general public license version 3 29 june 2007
gpl-2.0         grant gnu                   under the terms of the gnu general public license as published by the free software foundation( either)? version 2
gpl-3.0         grant gnu                   under the terms of the gnu general public license as published by the free software foundation( either)? version 3
gpl-1.0         grant gnu                   gnu general public license version 1 february 1989
gpl-2.0         grant gnu                   gnu general public license version 2 june 1991
gpl-3.0         grant gnu                   gnu general public license version 3 29 june 2007
gpl             grant gnu                   under the terms of the gnu general public license
gfdl            grant documentation         permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
mpl-2.0         grant mozilla               this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1         grant mozilla               subject to the mozilla public license version 1 1
epl-2.0         grant eclipse               made available under the terms of the eclipse public license (version |v )?2 0
epl-1.0         grant eclipse               made available under the terms of the eclipse public license (version |v )?1 0
cddl-1.0        grant development           subject to the terms of the common development and distribution license
unlicense       grant unencumbered          this is free and unencumbered software released into the public domain
wtfpl           grant fuck                  you just do what the fuck you want to
zlib            grant misrepresented        the origin of this software must not be misrepresented you must not claim that you wrote the original software
bsl-1.0         grant boost                 distributed under the boost software license version 1 0
bsl-1.0         grant organization          permission is hereby granted free of charge to any person or organization obtaining a copy of the software
artistic-2.0    grant artistic              (licensed|distributed) under the (terms of the )?artistic license (version )?2( 0)?
perl            grant perl                  under the same terms as perl( 5)?( itself)?
postgresql      grant agreement             permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement
ofl-1.1         grant font                  licensed under the sil open font license version 1 1
eupl-1.2        grant eupl                  licensed under the eupl( version| v)? 1 2
cc-by-nc-nd     grant creative              licensed under (a |the )?(terms of the )?creative commons attribution non ?commercial no ?deriv(ative)?s?( works)?
cc-by-nc-sa     grant creative              licensed under (a |the )?(terms of the )?creative commons attribution non ?commercial share ?alike
cc-by-nc        grant creative              licensed under (a |the )?(terms of the )?creative commons attribution non ?commercial
cc-by-nd        grant creative              licensed under (a |the )?(terms of the )?creative commons attribution no ?deriv(ative)?s?( works)?
cc-by-sa        grant creative              licensed under (a |the )?(terms of the )?creative commons attribution share ?alike
cc-by           grant creative              licensed under (a |the )?(terms of the )?creative commons attribution
cc0             grant waiving               the person who associated a work with this deed has dedicated the work to the public domain by waiving
cc0             grant cc0                   (released|dedicated|licensed|available) (under|into|to) (the )?(creative commons )?cc0
odbl            grant database              made available under the open database license
ogl             grant government            contains public sector information licensed under the open government licen[cs]e
elastic-2.0     grant elastic               licensed under the elastic license 2 0
busl-1.1        grant business              licensed under the business source license
sspl            grant server                under the terms of the server side public license
json            grant evil                  the software shall be used for good not evil
beerware        grant beer                  you can buy me a beer in return
public-domain   grant domain                (released|placed|dedicated|put) (in|into|to) the public domain
reserved        grant reproduced            no part of this (publication|book|work|site|website|document) may be reproduced (.{0,300} )?without (.{0,40} )?permission
proprietary     grant confidential          this (software|document|file) is (the )?(proprietary and confidential|confidential and proprietary)
proprietary     grant unauthorized,unauthorised unauthori[sz]ed copying of this (file|software|document) via any medium is strictly prohibited

apache-2.0      tag   apache                (spdx license identifier )?apache 2 0
apache-2.0      tag   apache                apache org licenses license 2 0( txt| html)?
apache-1.1      tag   apache                apache org licenses license 1 1
apache-1.1      tag   spdx                  spdx license identifier apache 1 1
mit             tag   spdx                  spdx license identifier mit
mit-0           tag   spdx                  spdx license identifier mit 0
mit             tag   opensource            opensource org licenses? mit( license)?( php)?
isc             tag   spdx                  spdx license identifier isc
isc             tag   opensource            opensource org licenses? isc( license)?
0bsd            tag   spdx,0bsd             (spdx license identifier )?0bsd
bsd-2-clause    tag   bsd                   (spdx license identifier )?bsd 2 clause
bsd-3-clause    tag   bsd                   (spdx license identifier )?bsd 3 clause
bsd-4-clause    tag   bsd                   (spdx license identifier )?bsd 4 clause
bsd             tag   opensource            opensource org licenses? bsd( license)?( php)?
gpl-1.0         tag   gpl                   spdx license identifier gpl 1 0( only| or later)?
gpl-2.0         tag   gpl                   (spdx license identifier )?gpl 2 0( only| or later)?
gpl-3.0         tag   gpl                   (spdx license identifier )?gpl 3 0( only| or later)?
gpl-2.0         tag   gnu                   gnu org licenses old licenses gpl 2 0( html| txt)?
gpl-3.0         tag   gnu                   gnu org licenses gpl 3 0( html| txt)?
gpl             tag   gnu                   gnu org (licenses|copyleft) gpl( html| txt)?
lgpl-2.0        tag   lgpl                  (spdx license identifier )?lgpl 2 0( only| or later)?
lgpl-2.1        tag   lgpl                  (spdx license identifier )?lgpl 2 1( only| or later)?
lgpl-3.0        tag   lgpl                  (spdx license identifier )?lgpl 3 0( only| or later)?
lgpl            tag   gnu                   gnu org (licenses|copyleft) (lgpl|lesser)( html| txt)?
agpl-3.0        tag   agpl                  (spdx license identifier )?agpl 3 0( only| or later)?
agpl-3.0        tag   gnu                   gnu org licenses agpl( 3 0)?( html| txt)?
gfdl            tag   gfdl                  (spdx license identifier )?gfdl 1 [123]( only| or later)?
gfdl            tag   gnu                   gnu org (licenses|copyleft) fdl( 1 [123])?( html| txt)?
mpl-2.0         tag   mpl                   (mozilla org |spdx license identifier )?mpl 2 0
mpl-1.1         tag   mpl                   (mozilla org |spdx license identifier )?mpl 1 1
epl-1.0         tag   epl                   (spdx license identifier )?epl (1 0|v10)
epl-2.0         tag   epl                   (spdx license identifier )?epl (2 0|v20)
epl             tag   eclipse               eclipse org legal epl( v10| v20| 2 0)?( html)?
edl-1.0         tag   eclipse               eclipse org org documents edl v10( php| html)?
cddl-1.0        tag   cddl                  (spdx license identifier )?cddl 1 [01]
unlicense       tag   unlicense             (spdx license identifier )?unlicense( org)?
wtfpl           tag   wtfpl                 (spdx license identifier )?wtfpl
zlib            tag   spdx                  spdx license identifier zlib
bsl-1.0         tag   spdx                  spdx license identifier bsl 1 0
bsl-1.0         tag   boost                 boost org license 1 0 txt
artistic-2.0    tag   artistic              (spdx license identifier )?artistic 2 0
artistic-1.0    tag   artistic              (spdx license identifier )?artistic 1 0( perl)?
ofl-1.1         tag   ofl                   (spdx license identifier )?ofl 1 1
ofl-1.1         tag   sil                   scripts sil org ofl
eupl-1.2        tag   eupl                  (spdx license identifier )?eupl 1 2
cecill          tag   cecill                (spdx license identifier )?cecill( b| c| 2 1| 2 0)
ms-pl           tag   spdx                  spdx license identifier ms pl
ncsa            tag   spdx                  spdx license identifier ncsa
python          tag   spdx                  spdx license identifier (python 2 0|psf 2 0)
ruby            tag   spdx                  spdx license identifier ruby
php-3.01        tag   php                   php net license 3 01( txt)?
vim             tag   spdx                  spdx license identifier vim
openssl         tag   spdx                  spdx license identifier openssl
cc-by-nc-nd     tag   creativecommons       creativecommons org licenses by nc nd( [1-4] [05])?
cc-by-nc-sa     tag   creativecommons       creativecommons org licenses by nc sa( [1-4] [05])?
cc-by-nc        tag   creativecommons       creativecommons org licenses by nc( [1-4] [05])?
cc-by-nd        tag   creativecommons       creativecommons org licenses by nd( [1-4] [05])?
cc-by-sa        tag   creativecommons       creativecommons org licenses by sa( [1-4] [05])?
cc-by           tag   creativecommons       creativecommons org licenses by( [1-4] [05])?
cc0             tag   creativecommons       creativecommons org publicdomain zero( 1 0)?
public-domain   tag   creativecommons       creativecommons org (publicdomain mark|licenses publicdomain)( 1 0)?
cc-by-nc-nd     tag   cc                    cc by nc nd( [1-4] [05])?
cc-by-nc-sa     tag   cc                    cc by nc sa( [1-4] [05])?
cc-by-nc        tag   cc                    cc by nc( [1-4] [05])?
cc-by-nd        tag   cc                    cc by nd( [1-4] [05])?
cc-by-sa        tag   cc                    cc by sa( [1-4] [05])?
cc-by           tag   cc                    cc by [1-4] [05]
cc0             tag   cc0                   cc0( 1 0)?( universal)?
odbl            tag   odbl                  (spdx license identifier )?odbl( 1 0)?
odc-by          tag   odc                   odc by( 1 0)?
pddl            tag   pddl                  (spdx license identifier )?pddl( 1 0)?
odbl            tag   opendatacommons       opendatacommons org licenses odbl( 1 0)?
odc-by          tag   opendatacommons       opendatacommons org licenses by( 1 0)?
pddl            tag   opendatacommons       opendatacommons org licenses pddl( 1 0)?
ogl             tag   nationalarchives      nationalarchives gov uk doc open government licence( version [123])?
elastic-2.0     tag   elastic               (spdx license identifier )?elastic 2 0
busl-1.1        tag   busl                  (spdx license identifier )?busl 1 1
sspl            tag   sspl                  (spdx license identifier )?sspl 1 0
openrail        tag   openrail              (creativeml |bigscience )?openrail( m| s| \+\+)?

apache-2.0      name  apache                apache (software )?license (version |v )?(2|v2)( 0)?
apache-2.0      name  apache                apache v?2 license
apache-1.1      name  apache                apache (software )?license (version |v )?1 1
apache          name  apache                apache (software )?license
mit             name  mit                   mit( style)? licen[cs]ed?
mit             name  expat                 expat license
x11             name  x11                   x11 license
isc             name  isc                   isc license
0bsd            name  bsd                   (zero clause|0 clause) bsd( license)?
bsd-2-clause    name  bsd                   (2 clause|two clause|simplified|freebsd) bsd( license)?
bsd-3-clause    name  bsd                   (3 clause|three clause|new|modified|revised) bsd( license)?
bsd-4-clause    name  bsd                   (4 clause|four clause|original|old) bsd( license)?
bsd             name  bsd,berkeley          (berkeley software distribution|bsd)( style)? licen[cs]ed?
agpl-3.0        name  affero                (gnu )?affero general public licen[cs]e( version| v)?( v?3)?( 0)?
agpl-3.0        name  agpl,agplv3           (gnu )?(agplv3|agpl( v?3)?)( 0)?
lgpl-2.1        name  lesser                (gnu )?lesser general public licen[cs]e( version| v)? v?2 1
lgpl-3.0        name  lesser                (gnu )?lesser general public licen[cs]e( version| v)? v?3( 0)?
lgpl            name  lesser,library        (gnu )?(lesser|library) general public licen[cs]e
lgpl-2.1        name  lgpl,lgplv2           (gnu )?(lgplv2|lgpl( version)? v?2) 1
lgpl-3.0        name  lgpl,lgplv3           (gnu )?(lgplv3|lgpl( version)? v?3)( 0)?
lgpl            name  lgpl                  (gnu )?lgpl
gpl-2.0         name  general               (gnu )?general public licen[cs]e( version| v)? v?2( 0)?
gpl-3.0         name  general               (gnu )?general public licen[cs]e( version| v)? v?3( 0)?
gpl             name  general               (gnu )?general public licen[cs]e
gpl-2.0         name  gpl,gplv2,gpl2        (gnu )?(gplv?2|gpl( version)? v?2)( 0)?
gpl-3.0         name  gpl,gplv3,gpl3        (gnu )?(gplv?3|gpl( version)? v?3)( 0)?
gpl             name  gpl                   (gnu )?gpl( license(d)?)?
gfdl            name  documentation         (gnu )?free documentation licen[cs]e( version 1 [123])?
mpl-2.0         name  mozilla               mozilla public licen[cs]e( version| v)? 2( 0)?
mpl-1.1         name  mozilla               mozilla public licen[cs]e( version| v)? 1 1
mpl             name  mozilla               mozilla public licen[cs]e
epl-1.0         name  eclipse               eclipse public licen[cs]e( version| v)? 1( 0)?
epl-2.0         name  eclipse               eclipse public licen[cs]e( version| v)? 2( 0)?
epl             name  eclipse               eclipse public licen[cs]e
edl-1.0         name  eclipse               eclipse distribution licen[cs]e( v| version)?( 1 0)?
cddl-1.0        name  development           common development and distribution licen[cs]e
cpl-1.0         name  common                common public licen[cs]e( version| v)?( 1 0)?
ipl-1.0         name  ibm                   ibm public licen[cs]e
apsl-2.0        name  apple                 apple public source licen[cs]e
npl-1.1         name  netscape              netscape public licen[cs]e
spl-1.0         name  sun                   sun public licen[cs]e
sissl           name  sun                   sun industry standards source licen[cs]e
qpl-1.0         name  qpl,public            q public licen[cs]e|qpl licen[cs]e
osl-3.0         name  software              open software licen[cs]e( version| v)?( 3 0)?
afl-3.0         name  academic              academic free licen[cs]e( version| v)?( 3 0)?
ecl-2.0         name  educational           educational community licen[cs]e
ms-pl           name  microsoft             microsoft public licen[cs]e( ms pl)?
ms-rl           name  microsoft             microsoft reciprocal licen[cs]e( ms rl)?
ncsa            name  illinois              (university of )?illinois ncsa( open source license)?
python          name  python                python software foundation licen[cs]e( version 2)?
python          name  psf                   psf licen[cs]e( agreement)?
ruby            name  ruby                  ruby( s)? licen[cs]e
php-3.01        name  php                   php licen[cs]e( version)?( 3 01)?
vim             name  vim                   vim licen[cs]e
openssl         name  openssl               openssl licen[cs]e
curl            name  curl                  curl licen[cs]e
libpng          name  libpng                (zlib )?libpng licen[cs]e
zlib            name  zlib                  zlib licen[cs]e
ijg             name  jpeg                  independent jpeg group( s)? (software|licen[cs]e)
unicode         name  unicode               unicode licen[cs]e( agreement)?( v3)?
w3c             name  w3c                   w3c software (notice and |and document )?licen[cs]e
icu             name  icu                   icu licen[cs]e
tcl             name  tcl                   tcl( tk)? licen[cs]e
intel           name  intel                 intel (simplified |open source )?software licen[cs]e
nvidia          name  nvidia                nvidia (source code |software |open model )?licen[cs]e
bsl-1.0         name  boost                 boost software licen[cs]e
artistic-1.0    name  artistic              artistic licen[cs]e (version )?1( 0)?
artistic-2.0    name  artistic              artistic licen[cs]e (version )?2( 0)?
artistic        name  artistic              artistic licen[cs]e
postgresql      name  postgresql            postgresql licen[cs]e
ofl-1.1         name  font                  (sil )?open font licen[cs]e
eupl-1.2        name  union                 european union public licen[cs]e
cecill          name  cecill                cecill (b |c )?licen[cs]e
mulan-2.0       name  mulan                 mulan (psl|permissive software licen[cs]e)( v2)?
hippocratic     name  hippocratic           hippocratic licen[cs]e
jpl             name  jpl                   jpl image use policy
wtfpl           name  fuck                  do what the fuck you want to public licen[cs]e
beerware        name  beerware,beer         beer ?ware licen[cs]e
unlicense       name  unlicense             the unlicense
elastic-2.0     name  elastic               elastic licen[cs]e( v2| 2 0)?
busl-1.1        name  business              business source licen[cs]e
sspl            name  server                server side public licen[cs]e
commons-clause  name  commons               commons clause( licen[cs]e)?
polyform        name  polyform              polyform (noncommercial|small business|shield|strict|perimeter|free trial) licen[cs]e
llama           name  llama                 llama( [1-4])?( [0-9])?( community)? licen[cs]e( agreement)?
gemma           name  gemma                 gemma terms of use
openrail        name  responsible           responsible ai licen[cs]e
cc-by-nc-nd     name  creative              creative commons attribution non ?commercial no ?deriv(ative)?s?( works)?
cc-by-nc-sa     name  creative              creative commons attribution non ?commercial share ?alike
cc-by-nc        name  creative              creative commons attribution non ?commercial
cc-by-nd        name  creative              creative commons attribution no ?deriv(ative)?s?( works)?
cc-by-sa        name  creative              creative commons attribution share ?alike
cc-by           name  creative              creative commons attribution( [1-4] [05])?
cc0             name  creative              creative commons (zero|cc0)
cc              name  creative              creative commons( licen[cs]ed?)?
odbl            name  database              open database licen[cs]e
odc-by          name  commons               open data commons attribution licen[cs]e
pddl            name  domain                public domain dedication and licen[cs]e
cdla            name  community             community data licen[cs]e agreement( permissive| sharing)?
ogl             name  government            open government licen[cs]e
etalab          name  etalab,ouverte        licence (ouverte|etalab)( open licence)?
dl-de           name  deutschland           datenlizenz deutschland( namensnennung| zero)?
public-domain   name  domain                (in|into|to) the public domain
public-domain   name  gemeinfrei,gemeinfreie gemeinfreie?( werke?| inhalte?)?
public-domain   name  domaine               domaine public
public-domain   name  dominio               dominio p.{1,2}blico

reserved        hint  rights                all rights (are )?reserved
reserved        hint  rights                some rights reserved
reserved        hint  vorbehalten           alle rechte vorbehalten
reserved        hint  droits                tous droits r(é|e)serv(é|e)s
reserved        hint  derechos              (todos los derechos reservados|reservados todos los derechos)
reserved        hint  diritti               tutti i diritti riservati
reserved        hint  direitos              todos os direitos reservados
reserved        hint  rechten               alle rechten voorbehouden
copyright       hint  copyright             copyright (c |© )?(19|20)[0-9]{2}
copyright       hint  copyright             (c |© )copyright
copyright       hint  copyright             copyright (notice|holder|owner)s?
copyrighted     hint  copyrighted           (is|are) copyrighted
proprietary     hint  proprietary           proprietary (and confidential|license|software)
proprietary     hint  permission            may not be (copied|reproduced|redistributed) (.{0,80} )?without (.{0,40} )?permission
proprietary     hint  eula,agreement        end user licen[cs]e agreement( eula)?|eula
non-commercial  hint  commercial            (for )?(non|not for) commercial (use|purposes)( only)?
non-commercial  hint  noncommercial         (for )?noncommercial (use|purposes)( only)?
research-only   hint  research,academic     for (academic|research)( and (academic|research|educational))? (use|purposes) only
permissive      hint  warranty              without warranty of any kind
permissive      hint  warranties            without warranties or conditions of any kind
open-source     hint  source                open source licen[cs]ed?
"""
