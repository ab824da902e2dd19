-- Each commune's change in bloc shares between consecutive elections.
-- uses: commune_bloc_shares
SELECT a.code_geo, a.annee AS annee_from, b.annee AS annee_to,
    b.pct_centre - a.pct_centre AS swing_centre, b.pct_divers - a.pct_divers AS swing_divers,
    b.pct_droite - a.pct_droite AS swing_droite, b.pct_gauche - a.pct_gauche AS swing_gauche,
    a.bloc_vainqueur AS winner_from, b.bloc_vainqueur AS winner_to,
    a.bloc_vainqueur <> b.bloc_vainqueur AS flipped
FROM commune_bloc_shares a
JOIN commune_bloc_shares b ON b.code_geo = a.code_geo AND b.annee = a.annee + 5
