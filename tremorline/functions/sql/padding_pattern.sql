-- Matches the Unicode white space at either end of a text.
'^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$'
