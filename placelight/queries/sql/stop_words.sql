-- Words too common in reviews to tell them apart.
SELECT string_split('with been him at am but not so for a of the and to in is very i my on it was '
    || 'as he his her you your we are have she had they us this hello hi over that me', ' ') AS words
