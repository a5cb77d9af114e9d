SELECT * FROM (VALUES (1, 'Dev.bg'), (2, 'Zaplata.bg'), (3, 'Noblehire.io')) AS t(SourceSystemKey, SourceSystemName)
