"""Words of common licences: names as they are mentioned, and the notices and grants that files carry."""

#: (label, name): a name counts wherever its words stand consecutively.
NAMES = (
    ("agpl", "affero general public license"),
    ("apache", "apache license"),
    ("apache", "apache 2.0"),
    ("bsd", "bsd license"),
    ("bsd", "2-clause bsd"),
    ("bsd", "3-clause bsd"),
    ("bsd", "bsd 2-clause"),
    ("bsd", "bsd 3-clause"),
    ("cc-by", "cc by 4.0"),
    ("cc-by", "cc by 3.0"),
    ("cc-by", "creative commons attribution 4.0"),
    ("cc-by-nc", "cc by-nc"),
    ("cc-by-nc", "creative commons attribution-noncommercial"),
    ("cc-by-nd", "cc by-nd"),
    ("cc-by-nd", "creative commons attribution-noderivatives"),
    ("cc-by-sa", "cc by-sa"),
    ("cc-by-sa", "creative commons attribution-sharealike"),
    ("cc0", "cc0 1.0"),
    ("gpl", "general public license"),
    ("isc", "isc license"),
    ("lgpl", "lesser general public license"),
    ("mit", "mit license"),
    ("mpl", "mozilla public license"),
)

#: (label, text): a text counts where most of its words are found in order.
TEXTS = (
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("apache", """you may not use this file except in compliance with the License. You may obtain a copy of the License
at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
express or implied. See the License for the specific language governing permissions and limitations under the
License."""),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
later version."""),
    ("lgpl", """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your
option) any later version."""),
    ("mpl", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for
any purpose, commercial or non-commercial, and by any means."""),
    ("zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software. Permission is granted to anyone to use this software
for any purpose, including commercial applications, and to alter it and redistribute it freely."""),
)
