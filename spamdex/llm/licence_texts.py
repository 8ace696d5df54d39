"""Known licence sentences and the ordered rules that recognise licences by them."""

# Identifier and text of each sentence. Case, punctuation and line breaks don't matter.
SENTENCES = """
mit-name: Released under the MIT License
mit-name: Licensed under the MIT License
mit-name: This project is licensed under the MIT License
mit-name: The MIT License
mit-grant: Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions
mit-notice: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software
mit-warranty: THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT
isc-grant: Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies
apache-2-name: Licensed under the Apache License, Version 2.0
apache-2-name: Released under the Apache License, Version 2.0
apache-2-name: Licensed under the Apache License, Version 2.0 (the "License")
apache-2-terms: you may not use this file except in compliance with the License
apache-2-copy: You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
bsd-grant: Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met
bsd-source: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer
bsd-binary: Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution
bsd-endorse: Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission
gpl-3-name: This work is licensed under the GNU General Public License, version 3
gpl-3-name: Licensed under the GNU General Public License, version 3
gpl-2-name: This work is licensed under the GNU General Public License, version 2
gpl-2-name: Licensed under the GNU General Public License, version 2
gpl-2-later: This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version
gpl-3-later: This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version
agpl-3-later: This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version
lgpl-2.1-later: This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version
lgpl-3-later: This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version
mpl-2-terms: This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0
cc-by-4: Licensed under CC BY 4.0
cc-by-4: This work is licensed under a Creative Commons Attribution 4.0 International License
cc-by-sa-4: Licensed under CC BY-SA 4.0
cc-by-sa-4: This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License
cc-by-nc-4: Licensed under CC BY-NC 4.0
cc-by-nc-4: This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License
cc-by-nd-4: Licensed under CC BY-ND 4.0
cc0: To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work
unlicense: This is free and unencumbered software released into the public domain
reserved: All rights reserved
"""

# Licence and the sentence identifiers that show it, in their order. The first
# rule that fits at a place wins, so longer ones stand before shorter ones.
RULES = """
MIT: mit-name mit-grant mit-notice mit-warranty
MIT: mit-grant mit-notice mit-warranty
MIT: mit-grant mit-notice
MIT: mit-name
ISC: isc-grant
Apache-2.0: apache-2-name apache-2-terms apache-2-copy
Apache-2.0: apache-2-name apache-2-terms
Apache-2.0: apache-2-name
BSD-3-Clause: bsd-grant bsd-source bsd-binary bsd-endorse
BSD-2-Clause: bsd-grant bsd-source bsd-binary
GPL-3.0: gpl-3-name
GPL-3.0-or-later: gpl-3-later
GPL-2.0: gpl-2-name
GPL-2.0-or-later: gpl-2-later
AGPL-3.0-or-later: agpl-3-later
LGPL-2.1-or-later: lgpl-2.1-later
LGPL-3.0-or-later: lgpl-3-later
MPL-2.0: mpl-2-terms
CC-BY-4.0: cc-by-4
CC-BY-SA-4.0: cc-by-sa-4
CC-BY-NC-4.0: cc-by-nc-4
CC-BY-ND-4.0: cc-by-nd-4
CC0-1.0: cc0
Unlicense: unlicense
All-rights-reserved: reserved
"""

# Phrases that put a work under the licence named next, wherever they stand in a sentence.
GRANTS = ("licensed under", "released under", "distributed under", "available under", "published under", "covered by", "subject to")
LINKS = ("", "the", "a", "the terms of the", "the terms of", "the conditions of the")

# Identifier of such a sentence and a name of the licence.
NAMES = """
mit-name: MIT License
mit-name: Expat License
isc-name: ISC License
apache-2-name: Apache License, Version 2.0
apache-2-name: Apache License 2.0
apache-2-name: Apache License v2.0
apache-2-name: Apache 2.0
bsd-2-name: BSD 2-Clause License
bsd-2-name: Simplified BSD License
bsd-3-name: BSD 3-Clause License
bsd-3-name: New BSD License
gpl-2-name: GNU General Public License, version 2
gpl-2-name: GNU General Public License v2.0
gpl-2-name: GPLv2
gpl-3-name: GNU General Public License, version 3
gpl-3-name: GNU General Public License v3.0
gpl-3-name: GPLv3
lgpl-2.1-name: GNU Lesser General Public License, version 2.1
lgpl-2.1-name: GNU Lesser General Public License v2.1
lgpl-2.1-name: LGPLv2.1
lgpl-3-name: GNU Lesser General Public License, version 3
lgpl-3-name: GNU Lesser General Public License v3.0
lgpl-3-name: LGPLv3
agpl-3-name: GNU Affero General Public License, version 3
agpl-3-name: GNU Affero General Public License v3.0
agpl-3-name: AGPLv3
mpl-2-terms: Mozilla Public License, v. 2.0
mpl-2-terms: Mozilla Public License 2.0
epl-2-name: Eclipse Public License 2.0
epl-2-name: Eclipse Public License v2.0
unlicense: Unlicense
cc0: CC0 1.0
"""

# Licences that such a sentence shows by itself.
NAME_RULES = """
ISC: isc-name
BSD-2-Clause: bsd-2-name
BSD-3-Clause: bsd-3-name
LGPL-2.1: lgpl-2.1-name
LGPL-3.0: lgpl-3-name
AGPL-3.0: agpl-3-name
EPL-2.0: epl-2-name
"""

# Creative Commons licences: the short and the long form of each kind, and the versions.
COMMONS = """
BY: Attribution
BY-SA: Attribution-ShareAlike
BY-NC: Attribution-NonCommercial
BY-ND: Attribution-NoDerivatives
BY-ND: Attribution-NoDerivs
BY-NC-SA: Attribution-NonCommercial-ShareAlike
BY-NC-ND: Attribution-NonCommercial-NoDerivatives
BY-NC-ND: Attribution-NonCommercial-NoDerivs
"""
COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# Names used in SPDX-License-Identifier tags.
SPDX = """
0BSD AFL-3.0 AGPL-3.0 AGPL-3.0-only AGPL-3.0-or-later Apache-1.1 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSD-4-Clause BSL-1.0 CC0-1.0
CDDL-1.0 CDDL-1.1 ECL-2.0 EPL-1.0 EPL-2.0 EUPL-1.1 EUPL-1.2 GFDL-1.3 GPL-2.0 GPL-2.0-only GPL-2.0-or-later GPL-3.0 GPL-3.0-only GPL-3.0-or-later
ISC LGPL-2.0 LGPL-2.1 LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0 LGPL-3.0-only LGPL-3.0-or-later LPPL-1.3c MIT MIT-0 MPL-1.1 MPL-2.0 MS-PL
MulanPSL-2.0 NCSA OFL-1.1 OSL-3.0 PostgreSQL Python-2.0 Unlicense UPL-1.0 WTFPL Zlib
"""
