SELECT doc_id, ifnull(lang, 'und') AS lang,
       translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
FROM documents
