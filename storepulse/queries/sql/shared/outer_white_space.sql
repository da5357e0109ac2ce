-- A pattern for white space at either end of a text.
'\A[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+\z'
